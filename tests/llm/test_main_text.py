"""Main texts of hand-labelled pages, the cut against all labellings, and odd input."""

import itertools
import random

from feedpulse.llm import main_text
from feedpulse.llm.main_text import fit_shapes, main_blocks, with_main_text

PAGES = "page_id bigint, url string, html string"

# Made-up pages.  Each holds these blocks, which are its article, among others.
ARTICLE = ["Bridges & rivers", "The old bridge was built in stone, and it still stands today.", "Yes.",
           "Boats pass below it every morning on their way to the sea.", "Stone arches", "Iron railings",
           "It will be closed for repairs until the end of the year."]
MENU = "<ul><li><a href=/>Home</a><li><a href=/n>News</a><li><a href=/m>More pages</a></ul>"
BODY = (f"<p>{ARTICLE[1]}<p>Yes.</p><p>Boats pass\n below <a href=/x>it</a> every<br>morning on their way to the sea."
        f"</p><ul><li>Stone arches<li>Iron railings</ul><p>{ARTICLE[6]}")
TITLE = "<h1>Bridges &amp; rivers</h1>"
REST = ("<p>Write to us if you want to know more about our work.</p>", "<p>We use small files to remember your visit.</p>",
        "<p>I cross it every day and never saw a boat!</p>")

SEMANTIC = (f"<html><head><title>T</title><style>p{{}}</style></head><body class='has-sidebar'><header>{MENU}</header>"
            f"<main><article><header>{TITLE}</header>{BODY}<aside>{REST[0]}</aside></article></main>"
            f"<section id=comments><article class=comment>{REST[2]}</article></section>"
            f"<footer>&copy; The bridge paper</footer><script>var a = '<p>no</p>';</script>")
NAMED = (f"<body><div class='site-header'>{MENU}</div><div id='cookieNotice'>{REST[1]}</div><div class=layout>"
         f"<div class='post-content'>{TITLE}{BODY}<div class='ad-slot'>{REST[0]}</div></div>"
         f"<div class='right sidebar'>{REST[0]}{MENU}</div></div><div class='comments-area'>{REST[2]}</div>"
         f"<form><p>Your name and what you think of it.</p><input><button>Send</button></form></body>")
WRAPPED = f"<body><form id=page><nav>{MENU}</nav><div class=entry>{TITLE}{BODY}</div></form><div role=dialog>{REST[1]}</div>"
UNMARKED = f"<table><tr><td>{MENU}<td>{TITLE}{BODY}</table><table><tr><td>{MENU}</table>"


def _corpus(spark):
    draw = random.Random(8)
    def prose(n):
        return " ".join("".join(draw.choices("aeionrst", k=5)) for _ in range(n)).capitalize() + "."
    rows = [(i, f"http://a/{i}", f"<nav>{MENU}</nav><article><h2>{prose(4)[:-1]}</h2>"
             + "".join(f"<p>{prose(draw.choice((1, 8, 30)))}</p>" for _ in range(6))
             + "</article><footer><a href=/>About</a></footer>") for i in range(40)]
    return spark.createDataFrame(rows, PAGES)


def test_articles_of_labelled_pages(spark):
    costs = fit_shapes(_corpus(spark))
    for page in (SEMANTIC, NAMED, WRAPPED, UNMARKED):
        assert main_blocks(page, costs) == ARTICLE
    # Without anything learned the markup alone decides.
    assert main_blocks(SEMANTIC, {}) == main_blocks(NAMED, {}) == ARTICLE


def test_odd_pages(spark):
    rows = [(1, "u", None), (2, None, ""), (3, "u", "<nav>a</nav>"), (4, "u", "<article>a &lt b&#33;<!-- c"),
            (4, "u", "<article>a &lt b&#33;<!-- c"), (5, "u", "<article>" + "<p>long text\n" * 20000), (6, "u", "<article>x<p cla")]
    pages = spark.createDataFrame([(*r, "x") for r in rows], PAGES + ", text string")
    got = with_main_text(pages, fit_shapes(pages))
    assert got.columns == ["page_id", "url", "text"]
    assert sorted((r.page_id, r.text) for r in got.collect()) == [
        (1, ""), (2, ""), (3, ""), (4, "a < b!"), (4, "a < b!"), (5, "\n\n".join(["long text"] * 20000)), (6, "x")]
    empty = pages.limit(0)
    assert fit_shapes(empty) == {} and with_main_text(empty, {}).count() == 0


def test_cut_is_the_cheapest_labelling():
    draw = random.Random(1)
    for _ in range(500):
        n = draw.randint(1, 8)
        scores = [draw.randint(-9, 9) for _ in range(n)]
        ties = [(a, b, draw.randint(0, 6)) for a in range(n) for b in range(a) if draw.random() < 0.5]
        def cost(content):
            return sum(abs(s) for s, c in zip(scores, content) if (s > 0) != c and s) \
                + sum(w for a, b, w in ties if content[a] != content[b])
        assert cost(main_text._cut(scores, ties)) == min(map(cost, itertools.product((False, True), repeat=n)))
