"""Text operators against plain restatements, with null, empty, long and repeated rows."""

import random
import re
import string

import pytest

from corpus_pipeline import drop_near_copies
from feedpulse.llm import shingle_join
from feedpulse.llm.components import components
from feedpulse.llm.contamination import contamination, without_benchmark_text
from feedpulse.llm.licenses import license_rules, scan_licenses
from feedpulse.llm.line_dedup import without_repeated_chunks
from feedpulse.llm.secret_scan import scan_secrets
from feedpulse.llm.shingle_join import linked_documents, one_of_each_group, shingle_set
from feedpulse.llm.url_templates import UrlRule, judge_urls

DOCS = "doc_id bigint, text string"


def _prose(seed: int, n: int) -> list[str]:
    random.seed(seed)
    return ["".join(random.choices("abcdefghij", k=5)) for _ in range(n)]


def _words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def test_contamination_matches_every_window(spark):
    item, short = _prose(1, 30), ["Only", "four", "words", "here"]
    docs = [(1, " ".join(_prose(2, 40) + item[5:17] + _prose(3, 9))), (2, " ".join(item[:9])),
            (3, "only FOUR, words\nhere " * 3), (4, None), (5, ""), (6, " ".join(item * 2)),
            (6, " ".join(item * 2)), (7, "É é " + " ".join(_prose(4, 3000))), (None, " ".join(item))]
    items = [(1, " ".join(item)), (2, " ".join(short)), (3, None), (4, "")]
    windows = {}
    for item_id, text in items:
        w = _words(text)
        for i in range(max(1, len(w) - 9)) if w else ():
            windows.setdefault(tuple(w[i:i + 10]), set()).add(str(item_id))
    expected = []
    for doc_id, text in docs:
        w, hit, found = _words(text), set(), set()
        for window, ids in windows.items():
            for i in range(len(w) - len(window) + 1):
                if tuple(w[i:i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    found |= ids
        expected.append((doc_id, len(w), len(hit), sorted(found)))
    rows = spark.createDataFrame(docs, DOCS)
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    got = [(r.doc_id, r.n_words, r.n_hit, list(r["items"])) for r in contamination(rows, bench).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    kept = without_benchmark_text(rows, bench)
    assert kept.columns == rows.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 4, 5, 7]
    assert contamination(rows.limit(0), bench).count() == 0
    assert contamination(rows, bench.limit(0)).where("contaminated").count() == 0


def test_shingle_groups_match_brute_force(spark):
    base, docs = _prose(5, 120), [(90, None), (91, ""), (92, "two words"), (93, "Two  words"), (94, "a b c d")]
    for i in range(40):
        copy = list(base)
        for place in random.sample(range(120), i % 5):
            copy[place] = f"edit{i}x{place}"
        docs.append((i, " ".join(copy)))
    docs += [(50 + i, " ".join(_prose(60 + i, 20 * i + 1))) for i in range(8)]
    sets = {i: set(shingle_set(t).tolist()) for i, t in docs}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    rows = spark.createDataFrame(docs, DOCS)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in linked_documents(rows).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}
    assert {r.doc_id for r in one_of_each_group(rows).collect()} == {i for i in sets if group[i] == i}
    assert linked_documents(rows.limit(0)).count() == 0


def test_texts_that_share_a_passage_are_no_candidates(spark, monkeypatch):
    passage, candidates = _prose(40, 300), []

    def noted(links):
        candidates.append(links.count())
        return components(links)

    monkeypatch.setattr(shingle_join, "components", noted)
    docs = [(i, " ".join(passage + _prose(41 + i, 500))) for i in range(12)]
    found = linked_documents(spark.createDataFrame(docs, DOCS)).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i for i, _ in docs}
    assert candidates[0] == 0


def test_signatures_are_compared_in_halves(spark, monkeypatch):
    find, nodes = shingle_join.candidate_links, []

    def noted(marks):
        nodes.append([r.node for r in marks.collect()])
        return find(marks)

    monkeypatch.setattr(shingle_join, "candidate_links", noted)
    words = _prose(60, 300)
    docs = [(i, " ".join(words[i:] + _prose(61 + i, 5))) for i in range(1, 9)]
    found = linked_documents(spark.createDataFrame(docs, DOCS)).collect()
    assert {r.component_id for r in found} == {1}
    assert max(map(len, nodes)) <= 0.6 * sum(map(len, nodes))
    assert not set(nodes[0]) & set(nodes[1])


def test_corpus_drops_copies_with_a_fifth_added(spark):
    words = _prose(8, 200)
    docs = [(1, " ".join(words)), (2, " ".join(words + _prose(9, 45))), (3, " ".join(words + _prose(10, 60)))]
    kept = drop_near_copies(spark, spark.createDataFrame(docs, DOCS), "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3]


def test_repeated_passage_stays_in_the_first_document(spark):
    def sentences(seed, n):
        words = _prose(seed, 9 * n)
        return [" ".join(words[9 * i:9 * i + 9]) + ". " for i in range(n)]

    passage = sentences(7, 20)
    docs = [(i, "".join(sentences(10 + i, 6) + passage + sentences(20 + i, 6))) for i in range(3)]
    docs += [(8, None), (9, ""), (10, "A short line. Another one.\n"), (11, "A short line. Another one.\n")]
    rows = spark.createDataFrame([(*d, "x") for d in docs], DOCS + ", chunks string").drop("chunks")
    got = {r.doc_id: r for r in without_repeated_chunks(rows).collect()}
    assert all(got[i].text == text for i, text in docs if i not in (1, 2))
    for i in (1, 2):
        own = sentences(10 + i, 6)
        assert got[i].removed_chars > 0.6 * len("".join(passage))
        assert got[i].text.startswith("".join(own[:5])) and passage[9] not in got[i].text


@pytest.mark.parametrize("lines", [1, 2, 3, 4])
def test_short_repeated_passage_goes_whole(spark, lines):
    def prose(seed, n):
        return " ".join(_prose(seed, n))

    docs, expected = [], {}
    for i in range(12):
        # The last line is short, and white space differs after it.
        parts = [prose(100 * i + k, 50 // lines) + ". " for k in range(lines)] + ["Three words more."]
        before, after = prose(5000 + i, 12) + ". ", prose(6000 + i, 12) + "."
        docs += [(i, "".join(parts)), (100 + i, before + "".join(parts) + "\n\n" + after)]
        expected |= {i: "".join(parts), 100 + i: before + after}
    docs.append((200, "Three words more. " + prose(7000, 15) + "."))
    expected[200] = docs[-1][1]
    got = without_repeated_chunks(spark.createDataFrame(docs, DOCS)).collect()
    assert {r.doc_id: r.text for r in got} == expected


def test_licenses(spark):
    # Made-up notices for the test.
    texts = ["Released under the MIT\nLicense, or mit-license. xmit license", None, "",
             "SPDX-License-Identifier: MPL-2.0", "under the GNU General Public License, version 3"]
    got = [(r.n_words, [(p.label, p.start) for p in r.phrases], sorted({d.label for d in r.licenses}))
           for r in scan_licenses(spark.createDataFrame(list(enumerate(texts)), DOCS)).orderBy("doc_id").collect()]
    assert got == [(10, [("mit", 3), ("mit", 6)], ["mit"]), (0, [], []), (0, [], []),
                   (6, [], ["mpl-2.0"]), (8, [("gpl", 3)], ["gpl-3.0"])]


@pytest.mark.parametrize("text, labels", [
    ("Served by Apache 2.4 on Linux.", set()), ("We run Apache 2 here", set()),
    ("Released under Apache 2.0.", {"apache-2.0"}), ("the Apache License, Version 2.0", {"apache-2.0"}),
    ("GNU Library General Public License, version 2", {"lgpl-2.0"}),
    ("GNU Lesser General Public License version 2", {"lgpl-2.0"}),
    ("GNU Lesser General Public License version 2.1", {"lgpl-2.1"}),
    ("GNU Lesser General Public License", {"lgpl"}), ("GNU General Public License v2", {"gpl-2.0"})])
def test_labels_of_license_names(spark, text, labels):
    found = scan_licenses(spark.createDataFrame([(1, text)], DOCS)).first().licenses
    assert {d.label for d in found} == labels


def test_other_text_under_the_same_id_stays(spark):
    passage, other = " ".join(_prose(12, 30)) + ".", " ".join(_prose(13, 30)) + "."
    rows = spark.createDataFrame([(1, passage), (2, passage), (2, other)], DOCS)
    got = without_repeated_chunks(rows).collect()
    assert sorted((r.doc_id, r.text) for r in got) == sorted([(1, passage), (2, ""), (2, other)])


def _sample(parsed) -> str:
    """A short text that a parsed pattern matches, with two blanks where any are allowed."""
    out = ""
    for kind, value in parsed:
        kind = str(kind)
        if kind == "LITERAL":
            out += chr(value)
        elif kind == "MAX_REPEAT":
            out += _sample(value[2]) * value[0]
        elif kind == "SUBPATTERN":
            out += _sample(value[3])
        elif kind == "BRANCH":
            out += _sample(value[1][0])
        elif kind == "IN":
            first, what = value[0]
            out += {"CATEGORY_SPACE": "\n ", "CATEGORY_NOT_WORD": ": "}.get(str(what)) or chr(
                what[0] if str(first) == "RANGE" else what)
        elif kind == "CATEGORY":
            out += ": "
    return out


def test_every_license_rule_is_tried(spark):
    texts = ["Released under Apache 2.0", "Released under CC0 1.0"]
    texts += [_sample(re._parser.parse(rule.pattern)) for rule in license_rules()]
    found = scan_licenses(spark.createDataFrame(list(enumerate(texts)), DOCS)).collect()
    assert [texts[r.doc_id] for r in found if not r.licenses] == []


def test_secrets(spark):
    # Made-up credentials for the test.
    texts = ["é Password = 'abcdef12' token:abc", "AKIA" + "A1" * 8, "ab" * 12 + " " + "ab" * 11, None, ""]
    rows = spark.createDataFrame(list(enumerate(texts)), DOCS)
    got = [[tuple(s) for s in r.known] for r in scan_secrets(rows).orderBy("doc_id").collect()]
    assert got == [[(2, 0, 22)], [(0, 1, 20)], [(0, 2, 24)], [], []]


@pytest.mark.parametrize("alphabet, length", [
    (string.ascii_letters + string.digits, 32), (string.ascii_uppercase + "234567", 32),
    (string.ascii_lowercase + string.digits, 40), (string.ascii_letters + string.digits + "+/", 64)])
def test_random_strings_found_in_any_number(spark, alphabet, length):
    # Made-up keys for the test.
    random.seed(11)
    keys = ["".join(random.choices(alphabet, k=length)) for _ in range(40)]
    slugs = ["how-to-plant-40-tomatoes-in-a-small-garden", "posts/2024/05/the-best-of-the-week",
             "InternationalConference2023Proceedings", "a1" * 16]

    def found(texts):
        rows = scan_secrets(spark.createDataFrame(list(enumerate(texts)), DOCS)).collect()
        return {r.doc_id for r in rows if r.random}

    assert found([keys[0], *slugs]) == {0}
    assert len(found(keys + slugs * 10) & set(range(40))) >= 38
    assert found(slugs * 10) == set()


@pytest.mark.parametrize("url, host, path, rule, verdict", [
    ("https://A.Example.com/en/1?q", "a.example.com", "/en/1", "example.com/en/", "block"),
    ("https://www.example.com/en/1", "www.example.com", "/en/1", "www.example.com/en/", "allow"),
    ("http://shop.net/es/", "shop.net", "/es/", "net/es/", "block"),
    ("no scheme", "", "", None, "allow"), (None, "", "", None, "allow")])
def test_url_rules(spark, url, host, path, rule, verdict):
    rows = spark.createDataFrame([(1, url), (2, "http://a.com/x")], "page_id bigint, url string")
    got = judge_urls(rows).where("page_id = 1").first()
    assert (got.host, got.path, got.rule, got.verdict) == (host, path, rule, verdict)


def test_one_very_long_string(spark):
    # Made-up image data for the test.
    random.seed(3)
    data = "".join(random.choices(string.ascii_letters + string.digits + "+/", k=1_000_000))
    found = scan_secrets(spark.createDataFrame([(1, f"x {data} y"), (1, f"x {data} y"), (2, None)], DOCS)).collect()
    assert [[(s.start, s.end) for s in r.random] for r in found if r.doc_id == 1] == [[(2, 1_000_002)]] * 2
    assert scan_secrets(spark.createDataFrame([], DOCS)).count() == 0


def test_templates_are_judged_per_host(spark):
    urls = [f"http://bad.net/es/{i}" for i in range(9)]  # blocked by rule
    urls += ["http://bad.net/en/1", "http://other.org/es/1", "http://other.org/en/" + "a/" * 5000]
    # A branch whose record differs from its host's keeps its own.
    urls += [f"http://news.com/ad/{i}" for i in range(30)] + [f"http://news.com/text/{i}" for i in range(30)]
    rules = (UrlRule("block", "net", "/es/"), UrlRule("block", "news.com", "/ad/1"), UrlRule("allow", "news.com", "/text/"))
    rows = spark.createDataFrame(list(enumerate(urls)) + [(0, urls[0])], "page_id bigint, url string")
    got = {urls[r.page_id]: r for r in judge_urls(rows, rules).collect()}
    assert got["http://bad.net/en/1"].verdict == "block"  # all that is known of the host is blocked
    assert got["http://other.org/es/1"].verdict == got[urls[11]].verdict == "allow"
    assert got["http://news.com/ad/7"].verdict == "block" and got["http://news.com/ad/7"].rule is None
    assert got["http://news.com/ad/7"].template == "/ad/*"
    assert judge_urls(rows.limit(0)).count() == 0
