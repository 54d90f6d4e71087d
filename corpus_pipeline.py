"""Training corpus pipeline: from raw documents to token ids.

Each stage takes the session, the documents that the stage before kept, and the folder of
the tables, and returns the documents it keeps.  Stages are written to the cluster's shared
folder, so a lost executor or a restart repeats one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from feedpulse.llm.byte_bpe import encoder, read_ranks, token_count
from feedpulse.llm.contamination import without_benchmark_text
from feedpulse.llm.line_dedup import cut_texts
from feedpulse.llm.queries import held_out
from feedpulse.llm.shingle_join import one_of_each_group
from feedpulse.llm.storage import saved
from feedpulse.llm.toxicity import fit_toxicity, toxicity
from feedpulse.sources.tables import read_table
from pyspark.sql import functions as F


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject; null and empty texts stay."""
    labels = read_table(spark, sf_dir, "labels", ["doc_id", "toxic"]).where(~held_out())
    return docs.where(toxicity(F.col("text"), fit_toxicity(docs, labels)) < 0.5)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that one with a smaller id has; those left empty go.

    Texts that were null or empty before stay.
    """
    cut = cut_texts(docs).where("removed_chars = 0 OR trim(text) != ''")
    changed = {"text": F.col("text"), "n_chars": F.when(F.col("removed_chars") > 0, F.char_length("text"))
               .otherwise(F.col("doc").getField("n_chars")).cast(docs.schema["n_chars"].dataType)}
    return cut.select(*[changed.get(c, F.col("doc").getField(c)).alias(c) for c in docs.columns])


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: four in five of their five-word shingles agree.

    The one with the smallest id stays, and so do null and empty texts.
    """
    return one_of_each_group(docs, percent=80, length=5)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat no benchmark passage; null and empty texts stay."""
    return without_benchmark_text(docs, read_table(spark, sf_dir, "benchmark", ["item_id", "text"]))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document (binary, four bytes each), checked to decode to its text."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encode, decode = encoder(spark, ranks)
    # Stored before they are decoded, so that a task never needs both Python workers at once.
    encoded = saved(docs.select(
        "doc_id", "lang", "source", encode("text").alias("ids"),
        F.xxhash64(F.coalesce("text", F.lit("")).cast("binary")).alias("print")), "token-ids")
    return encoded.select("doc_id", "lang", "source", token_count(F.col("ids")).alias("n_tokens"), "ids",
                          (F.xxhash64(decode("ids")) == F.col("print")).alias("round_trip"))


STAGES = [
    ("toxicity", drop_toxic),
    ("repeated passages", cut_repeated_passages),
    ("near copies", drop_near_copies),
    ("benchmark text", drop_benchmark_text),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, one after the other, on the table of documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
