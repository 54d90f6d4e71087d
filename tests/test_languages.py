from feedpulse.operators.languages import (language_line_rejects, language_lines_kept,
                                           language_pairs, unmatched_language_codes)

# Lookup lines made up for the test, in the language file's tab-separated layout.
LINES = [
    (1, "ISO a\tISO b\tName\r"),
    (2, "qaa\tqa\tAlpha\tx\ty"),
    (3, "qab\t\tBeta\tx\ty"),
    (4, "qac\tqc"),
    (5, "qad\tqd\t\t\t"),
    (6, "qae\tqe\t\tx\r"),
    (7, ""),
    (8, "qaf\tqa\tAlpha\tx\ty\r"),
    (9, "ISO a\tISO b\tName"),
    (10, " kur\tku \tKurdish \tk\tk"),
    (11, "qag\tqa\tAlpha bis\t\t"),
]


def _lines(spark):
    return spark.createDataFrame(LINES, "line_no bigint, line string")


def test_kept_lines(spark):
    kept = sorted(tuple(r) for r in language_lines_kept(_lines(spark)).collect())
    assert kept == [(2, "qa", "Alpha"), (6, "qe", ""), (8, "qa", "Alpha"),
                    (10, "ku ", "Kurdish "), (11, "qa", "Alpha bis")]


def test_pairs_dedupe(spark):
    pairs = sorted(tuple(r) for r in language_pairs(_lines(spark)).collect())
    assert pairs == [("ku ", "Kurdish "), ("qa", "Alpha"), ("qa", "Alpha bis"), ("qe", "")]
    raw = language_pairs(_lines(spark), dedupe=False)
    assert raw.where("lang = 'qa'").count() == 3


def test_rejects(spark):
    got = {r.line_no: r.reason for r in language_line_rejects(_lines(spark)).collect()}
    assert got == {1: "header", 3: "no_code", 4: "few_fields", 5: "few_fields", 7: "empty",
                   9: "header"}
    lines = {r.line_no: r.line for r in language_line_rejects(_lines(spark)).collect()}
    assert lines[1].endswith("\r")


def test_unmatched_codes(spark):
    posts = spark.createDataFrame([("qa",), ("QA",), (None,), (None,), ("ku",), ("qe",)], "lang string")
    got = {(r.lang, r.n_posts) for r in unmatched_language_codes(posts, language_pairs(_lines(spark))).collect()}
    assert got == {("QA", 1), (None, 2), ("ku", 1)}
