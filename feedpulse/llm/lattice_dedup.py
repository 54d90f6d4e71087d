"""Near copies among embeddings, found in cells of the E8 lattice.

Each table projects the unit vectors onto eight random directions, twice, and rounds both
results to the nearest points of the E8 lattice, the densest packing in eight dimensions.  The
two points together name a cell, so that unlike vectors seldom share one, however many there
are.  Vectors are compared when one lies in a cell that the other occupies or nearly occupies.
Links are decided by the exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.llm.components import components, joining_links
from feedpulse.llm.storage import saved

COSINE = 0.98
TABLES = 4
# Neighbouring points tried for each of a cell's two points, its own included.
PROBES = 2
# Width of a lattice cell as a multiple of the distance of two linked vectors after projection.
WIDTH = 3.0


def _nearest_d8(x: np.ndarray) -> np.ndarray:
    """Nearest integer points with an even sum of coordinates."""
    near = np.rint(x)
    gap = x - near
    odd = np.flatnonzero(near.sum(axis=1) % 2)
    worst = np.abs(gap[odd]).argmax(axis=1)
    near[odd, worst] += np.where(gap[odd, worst] >= 0, 1, -1)
    return near


def nearest_e8(x: np.ndarray) -> np.ndarray:
    """Nearest E8 points: D8, or D8 moved by one half in every coordinate."""
    whole, half = _nearest_d8(x), _nearest_d8(x - 0.5) + 0.5
    closer = ((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1)
    return np.where(closer[:, None], whole, half)


def lattice_cells(vectors: np.ndarray, tables: int, probes: int, cosine: float) -> np.ndarray:
    """Cell codes of unit vectors, [vector, table, probe]; probe 0 is the vector's own cell."""
    both = lattice_points(vectors, 2 * tables, probes, cosine)
    one, two = both[:, ::2, :, None], both[:, 1::2, None, :]
    return (one * 1_000_003 + two).reshape(len(vectors), tables, probes * probes)


def lattice_points(vectors: np.ndarray, tables: int, probes: int, cosine: float) -> np.ndarray:
    """Codes of the nearest lattice points, [vector, projection, probe]; probe 0 is the nearest.

    The others are found when the vector is pushed on from its nearest point.
    """
    n, size = vectors.shape
    random = np.random.default_rng(8)
    reach = np.sqrt(2 - 2 * cosine) * np.sqrt(min(8, size) / size) * WIDTH
    codes = np.empty((n, tables, probes), np.int64)
    weights = random.integers(1, 2 ** 62, 8) | 1
    for table in range(tables):
        directions = np.linalg.qr(random.normal(size=(size, min(8, size))))[0]
        point = vectors @ directions / reach + random.uniform(size=min(8, size))
        point = np.pad(point, ((0, 0), (0, 8 - point.shape[1])))
        own = nearest_e8(point)
        away = point - own
        for probe in range(probes):
            pushed = point if not probe else point + away * (0.3 * probe)
            cell = own if not probe else nearest_e8(pushed)
            codes[:, table, probe] = ((2 * cell).astype(np.int64) * weights).sum(axis=1)
    return codes


def _cells(tables: int, probes: int, cosine: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, same in batch.groupby(batch["embedding"].map(len)):
                x = np.stack(same["embedding"].to_numpy()).astype(np.float64)
                x /= np.abs(x).max(axis=1, keepdims=True)
                codes = lattice_cells(x / np.linalg.norm(x, axis=1, keepdims=True),
                                      tables, probes, cosine)
                index = np.indices(codes.shape)
                yield pd.DataFrame({
                    "vec_id": same["vec_id"].to_numpy()[index[0].ravel()],
                    "label": same["label"].to_numpy()[index[0].ravel()],
                    "place": index[1].ravel(), "cell": codes.ravel(),
                    "own": index[2].ravel() == 0}).drop_duplicates(["vec_id", "place", "cell"])
    return run


def _usable(vector: Column) -> Column:
    """Not null or empty, every component finite, one of them not zero."""
    return F.coalesce(
        (F.size(vector) > 0) & F.exists(vector, lambda x: x != 0) & F.forall(
            vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def _cosines(a: pd.Series, b: pd.Series) -> pd.Series:
    """Cosine of each pair of vectors; 0 if their lengths differ."""
    out = np.zeros(len(a))
    sizes = a.map(len).to_numpy()
    alike = sizes == b.map(len).to_numpy()
    for size in np.unique(sizes[alike]):
        rows = np.flatnonzero(alike & (sizes == size))
        x, y = (np.stack(v.to_numpy()[rows]).astype(np.float64) for v in (a, b))
        x, y = (v / np.abs(v).max(axis=1, keepdims=True) for v in (x, y))
        out[rows] = (x * y).sum(axis=1) / np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))
    return pd.Series(out)


def linked_vectors(vectors: DataFrame, cosine: float = COSINE, tables: int = TABLES,
                   probes: int = PROBES) -> DataFrame:
    """Links among vectors of the same label.

    vectors: vec_id (bigint), embedding (array of numbers), label.  One row for each row:
    vec_id, n_links (other vectors with a cosine of at least ``cosine``), component_id
    (smallest vec_id that links reach).  A vector that is null, zero or not finite, or has
    no label, links with nothing.  Equal vectors are compared once, as a class.
    """
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), "embedding",
                          F.col("label").cast("string").alias("label"))
    fit = rows.where(_usable(F.col("embedding")) & F.col("label").isNotNull()
                     & F.col("vec_id").isNotNull())
    classes = saved(fit.groupBy("label", "embedding").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "vector-classes")

    cells = saved(classes.select("vec_id", "label", "embedding").mapInPandas(
        _cells(tables, probes, cosine),
        "vec_id bigint, label string, place int, cell bigint, own boolean"), "vector-cells")
    home = cells.where("own").select("label", "place", "cell", F.col("vec_id").alias("a"))
    pairs = home.join(cells.withColumnRenamed("vec_id", "b").drop("own"),
                      ["label", "place", "cell"]).where("a != b") \
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    known = classes.select("vec_id", "embedding", "copies")
    left = known.toDF("a", "vector_a", "copies_a")
    right = known.toDF("b", "vector_b", "copies_b")
    links = saved(pairs.join(left, "a").join(right, "b")
                  .where(F.pandas_udf(_cosines, "double")("vector_a", "vector_b") >= cosine)
                  .select("a", "b", "copies_a", "copies_b"), "vector-links")

    others = links.select(F.col("a").alias("first"), F.col("copies_b").alias("n")) \
        .union(links.select("b", "copies_a")).groupBy("first").agg(F.sum("n").alias("n"))
    reached = components(joining_links(links.select("a", "b"))).withColumnRenamed("node", "first")
    by_class = classes.withColumnRenamed("vec_id", "first").join(others, "first", "left") \
        .join(reached, "first", "left").select(
            "label", "embedding", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "first").alias("component"))
    return rows.join(by_class, ["label", "embedding"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"))
