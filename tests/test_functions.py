from pyspark.sql import functions as F

from feedpulse.functions.html import html_to_text
from feedpulse.functions.parsing import iso_instant_ms, strict_long
from feedpulse.functions.windows import duration_ms, pane_ms
from tests import brute


def _one(spark, expr, values, ddl="v string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_strict_long(spark):
    values = ["+12", "-3", "110000000000000001", "", " 12 ", "1.5", "9223372036854775808",
              "9223372036854775807", "-9223372036854775808", None, "12a", "12\n"]
    assert _one(spark, strict_long, values) == [
        12, -3, 110000000000000001, None, None, None, None,
        9223372036854775807, -9223372036854775808, None, None, None]


def test_iso_instant(spark):
    values = ["2024-01-01T02:00:01+02:00", "2024-01-01T01:00:01+01:00[Europe/Paris]",
              "2024-01-01T00:00:01.123456789Z", "2024-01-01T00:00:01", "2024-01-01",
              "2024-02-30T00:00:01Z", "2024-01-01T00:00Z", "2024-01-01T00:00:01.250Z", None]
    got = _one(spark, iso_instant_ms, values)
    assert got == [1704067201000, 1704067201000, 1704067201123, None, None, None,
                   1704067200000, 1704067201250, None]
    assert got == [brute.instant_ms(v) for v in values]


def test_iso_instant_shape(spark):
    values = ["2024-01-01T00:00.5Z", "2024-01-01T00:00:01Z[]", "2024-01-01T00:00:01Z\n"]
    assert _one(spark, iso_instant_ms, values) == [None] * 3


def test_html_cases(spark):
    cases = {
        "<p>a</p><p>b<br>c</p>": "a b c",
        '<a href="/t">#<span>news</span></a>': "#news",
        "&lt;b&gt; &amp;amp;": "<b> &amp;",
        '<script>var t="</p>";</script>x<!-- c -->': "x",
        "1 < 2": "1 < 2",
        '<a title="a>b">x</a>': "x",
        "caf&eacute; &#233;t&#xE9; &#128512;": "café été 😀",
        "a&nbsp;&nbsp;b\n\t c": "a b c",
        "": "",
        "<div>open <b>tag": "open tag",
        "x <!-- never closed": "x",
        "<style>p{}</style><title>T</title>body": "T body",
        "&bogus; &amp": "&bogus; &",
        "<h1>and&amp</h1>": "and&",
        "&#000000000065;&notit;": "A¬it;",
        '<script>var a="<!--";</script><p>visible</p>': "visible",
        '<a title="<!--">k</a> tail': "k tail",
        "<style-guide>keep</style-guide> rest": "keep rest",
        "a<p-tag>b": "ab",
        "<p class=it's>hello</p><p>more</p>": "hello more",
        "a<script>x</script>b": "ab",
        "<p>if a <b then " + "x " * 50_000: "if a",
    }
    got = _one(spark, html_to_text, list(cases) + [None])
    assert got == list(cases.values()) + [None]


def test_html_matches_parser_reference(spark):
    # Made-up fragments for the test, mixing entities, quotes and stray brackets.
    samples = ['<p class="x">Hi &amp; bye</p><ul><li>one</li><li>two</li></ul>',
               "<b>bold</b><i>it</i> &quot;q&quot; &#39;s&#39;",
               "<h1>T</h1>\n<p>line<br/>next</p><img src='a>b.png'>tail",
               "a < b > c", "<table><tr><td>1</td><td>2</td></tr></table>"]
    assert _one(spark, html_to_text, samples) == [brute.html_text(s) for s in samples]


def test_durations():
    assert duration_ms("20 seconds") == 20_000
    assert duration_ms("1 minute") == 60_000
    assert duration_ms(500) == 500
    assert pane_ms(60_000, 20_000) == 20_000
    assert pane_ms(15_000, 10_000) == 5_000
