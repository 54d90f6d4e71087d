"""Tokens against a public encoder, vectors against brute force, toxicity, archive records."""

import os
import random

import numpy as np
import tiktoken

from feedpulse.llm import byte_bpe
from feedpulse.llm.components import components
from feedpulse.llm.lattice_dedup import linked_vectors
from feedpulse.llm.toxicity import fit_toxicity, score_toxicity
from feedpulse.llm.warc import derived_records


def test_tokens_equal_the_public_encoder(spark):
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    public = tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    random.seed(1)
    texts = [None, "", "a" * 3000, "日本語" * 300, "<|endoftext|>", " " * 99 + "\n x"] + [
        "".join(random.choices("abetnio ñé\n!9", k=300)) for _ in range(50)]
    encode, decode = byte_bpe.encoder(spark, ranks)
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select("i", encode("text").alias("ids"))
    for i, ids, back in rows.select("i", "ids", decode("ids")).collect():
        assert np.frombuffer(bytes(ids), "<u4").tolist() == public.encode_ordinary(texts[i] or "")
        assert bytes(back).decode() == (texts[i] or "")


def test_components_of_a_path(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(50, 60), (60, 50), (7, 7), (None, 3)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {**{i: 1 for i in range(1, 41)}, 50: 50, 60: 50}


def test_vector_links(spark):
    draw = np.random.default_rng(2)
    base = draw.normal(size=(20, 64))
    near = [b + draw.normal(size=64) * 0.05 for b in base for _ in range(4)]
    rows = [(i, [float(x) for x in v], i % 4 // 2) for i, v in enumerate(near)]
    rows += [(100, rows[0][1], 0), (101, None, 0), (102, [0.0] * 64, 0), (103, [float("nan")] * 64, 0),
             (104, rows[0][1], None), (105, [], 1)]
    usable = {i: (np.array(v) / np.linalg.norm(v), label) for i, v, label in rows[:81]}
    expected = {i: sum(x @ y >= 0.98 for j, (y, m) in usable.items() if j != i and m == label)
                for i, (x, label) in usable.items()}
    got = linked_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")).collect()
    found = {r.vec_id: r.n_links for r in got}
    # Rows 4n to 4n + 3 are near copies; their labels split them in two groups.
    assert all(r.component_id in (r.vec_id, r.vec_id - 1) for r in got if r.vec_id < 100)
    assert sum(r.component_id != r.vec_id for r in got) >= 36
    assert all(found[i] == 0 for i in range(101, 106))
    assert linked_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<double>, label int")).count() == 0
    assert all(found[i] <= n for i, n in expected.items())
    assert sum(found.values()) >= 0.9 * sum(expected.values()) > 0


def test_toxicity_on_held_out_documents(spark):
    # Made-up words stand for insults.
    random.seed(4)
    def text(toxic):
        words = ["".join(random.choices("aeinorst", k=6)) for _ in range(60)]
        for place in range(0, 60, 15) if toxic else ():
            words[place] = random.choice(["grumblex", "vilewort", "dungpate"])
        return " ".join(words)
    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(400)] + [(900, None, 0), (901, "", 0)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id bigint, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id bigint, toxic int")
    model = fit_toxicity(docs, labels.where("doc_id < 300"))
    scores = {r.doc_id: r.score for r in score_toxicity(docs, model).where("doc_id >= 300").collect()}
    right = sum((scores[i] >= 0.5) == bool(toxic) for i, _, toxic in rows[300:])
    assert right >= 0.95 * len(rows[300:]) and all(0 <= s <= 1 for s in scores.values())
    untrained = fit_toxicity(docs, labels.limit(0))
    assert score_toxicity(docs, untrained).where("score >= 0.5").count() == 0


def test_words_of_copies_are_no_sign_of_toxicity(spark):
    # Made-up words stand for insults.
    draw = random.Random(5)
    def text(*extra):
        return " ".join(["".join(draw.choices("aeinorst", k=6)) for _ in range(40)] + list(extra))
    rows = [(i, text("grumblex", "vilewort") if i % 4 == 0 else text(), int(i % 4 == 0)) for i in range(300)]
    copied = text("grumblex", "vilewort", "zuqqaba", "kuwwiba")
    rows += [(1000 + i, f"{copied} {i}", 1) for i in range(60)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id bigint, text string")
    model = fit_toxicity(docs, spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id bigint, toxic int"))
    new = spark.createDataFrame([(1, text("zuqqaba", "kuwwiba")), (2, text("vilewort", "grumblex"))], docs.schema)
    assert [r.score >= 0.5 for r in score_toxicity(new, model).orderBy("doc_id").collect()] == [False, True]


def test_derived_records(spark):
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n<p>caf\xc3\xa9</p><p>b</p>"
    head = (b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:1>\r\nWARC-Target-URI: http://a/\r\n"
            b"Content-Length: %d\r\n\r\n" % len(http))
    rows = [(bytearray(x),) if x is not None else (None,) for x in (
        head + http + b"\r\n\r\n", b"WARC/1.1\r\nWARC-Type: request\r\n\r\n", b"", None)]
    got = {r.type: r for r in derived_records(spark.createDataFrame(rows, "record binary")).collect()}
    assert set(got) == {"metadata", "conversion"}
    assert bytes(got["conversion"].block).decode() == "café b"
    assert all(r.refers_to == "<urn:uuid:1>" for r in got.values())
    assert got["metadata"].concurrent_to == got["conversion"].record_id
    assert b"source-header: Content-Type: text/html" in bytes(got["metadata"].block)


def test_images_have_no_text_record(spark):
    # A made-up image body for the test.
    record = (b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:2>\r\n\r\n"
              b"HTTP/1.1 200 OK\r\nContent-Type: image/png\r\n\r\n\x89PNG abc")
    rows = derived_records(spark.createDataFrame([(bytearray(record),)], "record binary")).collect()
    assert [(r.type, r.concurrent_to) for r in rows] == [("metadata", None)]
    assert b"WARC-Concurrent-To" not in bytes(rows[0].record)
    assert derived_records(spark.createDataFrame([], "record binary")).count() == 0
