"""Weights, scores and draws against a plain restatement."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

from feedpulse.llm import resampling
from feedpulse.llm.resampling import cutoff_key, resampled, runs


def _words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def _buckets(text):
    w = _words(text)
    return Counter(crc32(" ".join(w[i:i + n]).encode()) % 10000 for n in (1, 2, 3) for i in range(len(w) - n + 1))


def _plain(docs, target, percent):
    source, wanted = Counter(), Counter()
    for _, text in docs:
        source.update(_buckets(text))
    for text in target:
        wanted.update(_buckets(text))
    s_all, t_all = sum(source.values()), sum(wanted.values())
    out = []
    for doc_id, text in docs:
        found = _buckets(text)
        weight = sum(n * math.floor(1000 * math.log((wanted[b] + 1) * (s_all + 10000) / ((source[b] + 1) * (t_all + 10000))))
                     for b, n in found.items())
        h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out.append((doc_id, sum(found.values()), weight, weight + noise, len(_words(text)) >= 20))
    allowed = sorted((r for r in out if r[4]), key=lambda r: (-r[3], r[0]))
    rank = {r[0]: i for i, r in enumerate(allowed[:len(allowed) * percent // 100], 1)}
    return sorted((*r[:4], rank.get(r[0])) for r in out)


def test_draw_equals_plain_restatement(spark, monkeypatch):
    monkeypatch.setattr(resampling, "FEW_KEYS", 5)
    draw = random.Random(5)
    vocabulary = ["One", "two", "3", "vier", "élan", "日本", "six-seven", "EIGHT"]
    docs = [(i, " ".join(draw.choices(vocabulary, k=draw.choice((5, 25, 60))))) for i in range(150)]
    docs += [(200, None), (201, ""), (202, "long " * 3000)]
    target = ["two 3 vier two 3", "élan", None]
    rows = spark.createDataFrame([(*r, 0) for r in docs], "doc_id bigint, text string, score int").repartition(5)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    got = resampled(rows, wanted, percent=30).drop("n_words")
    assert sorted(map(tuple, got.collect())) == _plain(docs, target, 30)
    assert resampled(rows.limit(0), wanted).count() == 0
    untargeted = resampled(rows, wanted.limit(0)).drop("n_words")
    assert sorted(map(tuple, untargeted.collect())) == _plain(docs, [], 5)


def test_repeated_rows_and_null_ids(spark):
    text = "the same twenty words " * 6
    docs = spark.createDataFrame([(1, text)] * 30 + [(None, text)] * 10, "doc_id bigint, text string")
    ranks = [r["rank"] for r in resampled(docs, docs, percent=50).collect()]
    assert sorted(r for r in ranks if r) == list(range(1, 21)) and ranks.count(None) == 20


def test_cutoff_key_at_every_place(spark, monkeypatch):
    monkeypatch.setattr(resampling, "FEW_KEYS", 2)
    draw = random.Random(6)
    keys = [(draw.choice((-5, 0, 7, draw.randrange(1000))), i) for i in range(60)]
    rows = spark.createDataFrame(keys, "score bigint, doc_id bigint").repartition(3).cache()
    ordered = sorted(keys, key=lambda k: (-k[0], k[1]))
    for k in (1, 2, 17, 30, 59, 60):
        assert cutoff_key(rows, k) == ordered[k - 1]


def test_long_texts_read_in_pieces(monkeypatch):
    text = "Aa b, ccc 日本 e" * 50
    whole = Counter(b for _, part in runs(text) for b in part.tolist())
    monkeypatch.setattr(resampling, "PIECE_BYTES", 7)
    pieces = list(runs(text))
    assert len(pieces) > 20 and sum(n for n, _ in pieces) == len(_words(text))
    assert Counter(b for _, part in pieces for b in part.tolist()) == whole == _buckets(text)
