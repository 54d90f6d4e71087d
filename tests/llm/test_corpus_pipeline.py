"""The stages of the corpus pipeline, one after the other, on documents made for the test."""

import os
import random

import corpus_pipeline
import pytest
from feedpulse.llm.storage import Scratch
from feedpulse.session import shared_root

COLUMNS = ("doc_id bigint, text string, lang string, source string, n_chars bigint, "
           "lines string, whole string, gain string, score string, removed_chars string, key string")


def _prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("aeinorst", k=6)) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    # Made-up words stand for insults.
    texts = {i: _prose(i, 40) for i in range(200)}
    for i in range(0, 200, 4):
        texts[i] = f"{texts[i]} grumblex {texts[i][:50]} vilewort"
    passage = _prose(1000, 60)
    texts |= {300: None, 301: "", 302: f"{_prose(302, 80)} {passage}", 303: f"{_prose(303, 80)} {passage}",
              304: _prose(304, 90), 305: _prose(304, 90)[:-1] + " edited.", 306: _prose(306, 100_000),
              307: f"{_prose(307, 30)[:-1]} {_prose(2000, 15)}"}
    rows = [(i, t, "en", "web", len(t or ""), *"abcdef") for i, t in texts.items()]
    rows += [rows[-8], rows[-7], rows[-6]]  # the null, the empty and one other document again
    folder = str(tmp_path_factory.mktemp("corpus"))
    for name, data, schema in (
            ("documents", rows, COLUMNS),
            ("labels", [(i, int(i % 4 == 0)) for i in range(200)], "doc_id bigint, toxic int"),
            ("benchmark", [(1, _prose(2000, 15)), (2, None)], "item_id bigint, text string")):
        spark.createDataFrame(data, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder, texts, passage


def test_every_stage(spark, tables):
    folder, texts, passage = tables
    docs, seen = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, corpus_pipeline.saved(stage(spark, docs, folder), "stage")
        assert docs.columns == before.columns
        assert docs.where("concat(lines, whole, gain, score, removed_chars, key) != 'abcdef'").count() == 0
        seen[name] = {r.doc_id: r for r in docs.collect()}
    clean = {i for i in texts if i >= 300 or i % 4}
    assert set(seen["toxicity"]) == clean
    passages = seen["repeated passages"]
    assert passages[302].text == texts[302] and passage not in passages[303].text
    assert passages[303].n_chars == len(passages[303].text)
    assert set(passages) - set(seen["near copies"]) <= {305}
    assert set(seen["near copies"]) - set(seen["benchmark text"]) == {307}
    assert clean - set(seen["benchmark text"]) == {305, 307}
    assert seen["benchmark text"][306].text == texts[306]


def test_whole_pipeline(spark, tables):
    out = corpus_pipeline.run(spark, tables[0])
    assert out.where("round_trip").count() == out.count() > 150
    assert out.where("doc_id IN (300, 301) AND n_tokens = 0").count() >= 2


def test_scratch_tables_go_when_their_block_ends(spark):
    def folders():
        return {f for f in os.listdir(f"{shared_root(spark)}/feedpulse") if f.startswith("scratch-test")}

    with Scratch(spark) as scratch:
        assert scratch.saved(spark.range(3), "scratch-test").count() == 3
        assert len(folders()) == 1
    assert not folders()
