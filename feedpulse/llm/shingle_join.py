"""Documents whose sets of word shingles overlap, linked into groups.

Equal sets are one class from the start.  A first step finds blocks: the shingle hashes
of a class are cut into more ranges than two linked sets can have differences, so linked
sets agree in a whole range, and classes that share the content of a range belong to one
block if they agree in as many ranges as linked sets do.  Within a block, the sparse matrix of documents by shingles is multiplied with its
transpose, which counts the overlaps; pairs below the bound that their sizes give are
discarded.  Large blocks are multiplied in tiles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.llm.components import components
from feedpulse.llm.storage import Scratch, saved, sent_if_small

# Words in a shingle.
SHINGLE = 4
# Documents link when PERCENT * union <= 100 * intersection.
PERCENT = 85
# Shingles in one tile of a block.
TILE = 1_000_000
# Nodes with a signature up to which all their pairs are counted.
FEW = 32

_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: str | None, length: int = SHINGLE) -> np.ndarray:
    """Sorted distinct hashes of all shingles of ``length`` words; a shorter text is one shingle."""
    words = (text or "").encode().lower().split()
    if len(words) < length:
        grams = [b" ".join(words)] if words else []
    else:
        grams = map(b" ".join, zip(*(words[i:] for i in range(length))))
    return np.unique(np.fromiter(map(xxhash.xxh3_64_intdigest, grams), np.uint64))


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(29))


def size_bands(largest: int, percent: int) -> list[int]:
    """Upper ends of bands of set sizes; the sizes of linked sets lie in one or two in a row."""
    ends = [1]
    while ends[-1] < largest:
        ends.append(max(ends[-1] + 1, ends[-1] * 100 // percent))
    return ends


def signatures(shingles: np.ndarray, percent: int = PERCENT) -> tuple[np.ndarray, list[int]]:
    """Hashes that any two different linked sets have in common, and how many of them at least.

    In a band, linked sets differ in at most ``d`` shingles.  With d + 1 + s ranges at least
    1 + s are equal, so a set has that many, less its empty ranges, in common with each set it
    is linked to.  Sets with over s empty ranges also give the hashes of their smallest
    shingles, of which linked sets share one.  The lowest bit of a hash tells even from odd
    bands; the numbers are those of even and odd bands.
    """
    n, least = len(shingles), [1, 1]
    if not n:
        return shingles.astype(np.int64), least
    bands = size_bands(n * 100 // percent + 2, percent)
    own = int(np.searchsorted(bands, n))
    out = []
    for band in (own, own + 1):
        if band >= len(bands):
            continue
        differences = (100 - percent) * 2 * bands[band] // (100 + percent)
        if not differences:
            continue
        spare = int(max(np.ceil(np.sqrt(differences)), differences // 8))
        ranges = differences + 1 + spare
        width = np.uint64(2 ** 64 // ranges + 1)
        which = shingles // width
        starts = np.flatnonzero(np.r_[True, which[1:] != which[:-1]])
        content = np.add.reduceat(_mixed(shingles), starts)
        tag = np.uint64(band * 1_000_003)
        found = [_mixed(content + which[starts] * _MIX + tag)]
        least[band % 2] = max(1, 1 + spare - (ranges - len(starts)))
        if ranges - len(starts) > spare:
            first = n - -(-n * percent // 100) + 1
            found.append(_mixed(shingles[:first] + tag + np.uint64(1)))
        out += [f & ~np.uint64(1) | np.uint64(band % 2) for f in found]
    return (np.concatenate(out).view(np.int64) if out else np.zeros(0, np.int64)), least


def _features(percent: int, length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text.as_py(), length) for text in batch.column("text")]
            marks, least = zip(*(signatures(s, percent) for s in sets)) if sets else ((), ())
            ends = np.cumsum([0, *map(len, marks)]).astype(np.int32)
            values = np.concatenate([*marks, np.zeros(0, np.int64)])
            digests = [xxhash.xxh3_128_digest(s.tobytes()) for s in sets]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                pa.array(digests, pa.binary()), pa.array(np.frombuffer(b"".join(digests), np.int64)[::2] & ~1),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(values)),
                pa.array(least, pa.list_(pa.int32()))],
                ["doc_id", "n_shingles", "digest", "class", "signatures", "least"])
    return run


def spanning_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Pairs of positions of linked sets that join the same groups as all links do.

    A row of the product holds the overlaps of one set with all others; those below the
    bound that the two sizes give are discarded.  A pair needs the row of one side only, so
    once every set outside the largest group has had its row, no link between groups is left.
    """
    sizes = np.array([len(x) for x in sets])
    columns = np.unique(np.concatenate(sets), return_inverse=True)[1]
    by_column = np.argsort(columns, kind="stable")
    documents = np.repeat(np.arange(len(sets)), sizes)[by_column]
    firsts = np.searchsorted(columns[by_column], np.arange(columns.max() + 2))
    ends = np.cumsum(sizes)

    links, group, members = [], np.arange(len(sets)), np.ones(len(sets), np.int64)
    largest, waiting = 0, list(range(len(sets)))
    while any(group[i] != largest for i in waiting):
        later = []
        for i in waiting:
            if group[i] == largest:
                later.append(i)
                continue
            own = columns[ends[i] - sizes[i]:ends[i]]
            lengths = firsts[own + 1] - firsts[own]
            places = np.repeat(firsts[own] - np.cumsum(lengths) + lengths, lengths) \
                + np.arange(lengths.sum())
            overlap = np.bincount(documents[places], minlength=len(sets))
            linked = np.flatnonzero((100 + percent) * overlap >= percent * (sizes + sizes[i]))
            joined, first = np.unique(group[linked], return_index=True)
            links += [(i, int(linked[k])) for g, k in zip(joined, first) if g != group[i]]
            if len(joined) > 1:
                to = joined[members[joined].argmax()]
                members[to] = members[joined].sum()
                group[np.isin(group, joined)] = to
                largest = to if members[to] > members[largest] else largest
        waiting = later
    return links


def _link_tile(percent: int, length: int):
    def run(tile: pd.DataFrame) -> pd.DataFrame:
        """Links that join the groups among the documents of one tile."""
        ids = tile["doc_id"].to_numpy()
        links = spanning_links([shingle_set(t, length) for t in tile["text"]], percent)
        return pd.DataFrame([(ids[i], ids[j]) for i, j in links], columns=["a", "b"]).astype("int64")
    return run


def candidate_links(marks: DataFrame) -> DataFrame:
    """Links (a, b) that join all nodes whose sets can be linked, and few others.

    marks: signature, node, and the number of signatures, ``least``, that the node has in common
    with each it is linked to.  Two nodes that share no signature of more than FEW nodes have to
    share ``least`` others, so their pairs are counted.  The nodes of any other signature are
    linked to one of them without counting, since their pairs grow with the square.
    """
    with Scratch(marks.sparkSession) as scratch:
        holders = Window.partitionBy("signature")
        # Signatures are dealt out once, and equal sets are one node, so their copies go afterwards.
        shared = scratch.saved(marks.select(
            "*", F.min("node").over(holders).alias("a"), F.max("node").over(holders).alias("last"))
            .where("a != last").distinct().withColumn("n", F.count("*").over(holders))
            .withColumn("in_common", F.count("*").over(Window.partitionBy("node")))
            .where("in_common >= least"), "shared-signatures")
        frequent = shared.where(F.col("n") > FEW).where("a != node").select("a", F.col("node").alias("b"))
        holder = F.struct("node", "least")
        pairs = shared.where(F.col("n") <= FEW).groupBy("signature") \
            .agg(F.sort_array(F.collect_list(holder)).alias("nodes")) \
            .select("nodes", F.posexplode("nodes").alias("i", "one")) \
            .select("one", F.explode(F.slice("nodes", F.col("i") + 2, FEW)).alias("other")) \
            .groupBy(F.col("one.node").alias("a"), F.col("other.node").alias("b")) \
            .agg(F.count("*").alias("n"), F.max(F.greatest("one.least", "other.least")).alias("least")) \
            .where("n >= least")
        return saved(pairs.select("a", "b").union(frequent).distinct(), "shingle-candidates")


def linked_documents(docs: DataFrame, percent: int = PERCENT, length: int = SHINGLE) -> DataFrame:
    """Groups of documents whose shingle sets have a Jaccard similarity of percent / 100.

    ``length`` is the number of words in a shingle.
    docs: doc_id (bigint), text.  One row for each row of docs: doc_id, n_shingles,
    component_id (the smallest doc_id that links reach, itself included).  Null and empty
    texts link with nothing; rows without an id get none.
    """
    docs = docs.select("doc_id", "text")
    with Scratch(docs.sparkSession) as scratch:
        marked = scratch.saved(docs.mapInArrow(
            _features(percent, length),
            "doc_id bigint, n_shingles bigint, digest binary, class bigint, signatures array<bigint>, "
            "least array<int>"),
            "shingle-signatures")
        found = saved(marked.drop("signatures", "least"), "shingle-sets")
        # A node is a class in one band, so blocks don't grow from band to band.  A class is half of a
        # digest; should two digests agree in it, their sets only come into one block.
        marks = marked.where("n_shingles > 0 AND doc_id IS NOT NULL") \
            .select("class", "least", F.explode("signatures").alias("signature")) \
            .select("signature", F.expr("class | (signature & 1)").alias("node"),
                    F.get("least", F.expr("int(signature & 1)")).alias("least"))
        # Even and odd bands have no node in common, so the shuffle of one half is deleted before
        # that of the other begins.
        even, odd = (candidate_links(marks.where(F.expr(f"signature & 1 = {half}"))) for half in (0, 1))
    classes = saved(found.where("n_shingles > 0 AND doc_id IS NOT NULL")
                    .groupBy("digest", "class", "n_shingles").agg(F.min("doc_id").alias("first")), "shingle-classes")
    blocks = components(even.union(odd)).select(F.expr("node & ~1L").alias("class"), F.col("component").alias("block"))
    blocks = saved(blocks.join(classes, "class").select(F.col("first").alias("doc_id"), "n_shingles", "block"),
                   "shingle-blocks")

    sizes = saved(blocks.groupBy("block").agg(F.ceil(F.sum("n_shingles") / TILE).cast("int").alias("parts")),
                  "shingle-block-sizes")
    placed = saved(blocks.drop("n_shingles").join(sent_if_small(sizes), "block").withColumn(
        "part", F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")), "shingle-tiles")
    tiles = docs.join(sent_if_small(placed), "doc_id").withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    links = tiles.groupBy("block", F.least("part", "other").alias("row"),
                          F.greatest("part", "other").alias("column")) \
        .applyInPandas(_link_tile(percent, length), "a bigint, b bigint")
    reached = components(links).withColumnRenamed("node", "first")
    members = classes.select("digest", "first").join(reached, "first", "left") \
        .select("digest", F.coalesce("component", "first").alias("component"))
    return found.join(members, "digest", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component"))
        .otherwise(F.col("doc_id")).alias("component_id"))


def one_of_each_group(docs: DataFrame, percent: int = PERCENT, length: int = SHINGLE) -> DataFrame:
    """The documents, all columns as they are, that have the smallest id of their group."""
    groups = linked_documents(docs, percent, length)
    others = groups.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(sent_if_small(saved(others, "near-copies")), "doc_id", "left_anti") \
        .select(*docs.columns)
