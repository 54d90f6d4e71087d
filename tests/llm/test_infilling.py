"""Cuts against plain string slicing, and exact round trips."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from feedpulse.llm.infilling import BLOCK_BYTES, BlockTree, infilled, restored

# Made-up texts: scripts of one to four bytes a character, markers, and one of many blocks.
TEXTS = ["", "a", "é", "日本語 \U0001F600 text", "x" * BLOCK_BYTES, "ab\n c" * 3000, "half <P marker",
         "has <M> inside", " leading", "".join(random.Random(3).choices("aé日\U0001F600 \n", k=9000))]


def _plain(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(text), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(text), "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return len(text), "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_texts_equal_string_slicing(spark):
    rows = [(i, TEXTS[i % len(TEXTS)]) for i in range(120)] + [(200, None), (None, "no id"), (7, TEXTS[7])]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows],
                                 "doc_id bigint, text string, form string, n_units int")
    out = infilled(docs)
    got = [tuple(r) for r in out.collect()]
    assert sorted(got, key=repr) == sorted([(i, *_plain(i, t)) for i, t in rows], key=repr)
    assert {r[2] for r in got} == {"plain", "psm", "spm"}
    back = out.select("doc_id", restored(F.col("output"), F.col("form")).alias("text"))
    assert sorted(map(tuple, back.collect()), key=repr) == sorted([(i, t or "") for i, t in rows], key=repr)
    assert infilled(docs.limit(0)).count() == 0


@pytest.mark.parametrize("unit", ["characters", "words", "lines"])
def test_block_tree_counts(unit):
    for text in TEXTS:
        tree = BlockTree(text.encode(), unit)
        if unit == "characters":
            starts = list(range(len(text)))
        elif unit == "words":
            starts = [i for i, c in enumerate(text) if c not in " \n" and (i == 0 or text[i - 1] in " \n")]
        else:
            starts = [i for i in range(len(text)) if i == 0 or text[i - 1] == "\n"]
        assert (tree.n_units, tree.n_characters) == (len(starts), len(text))
        for k in {0, 1, len(starts) // 3, len(starts) - 1, len(starts)} - {-1}:
            expected = 0 if k == 0 else starts[k] if k < len(starts) else len(text)
            assert tree.characters_before(k) == expected
