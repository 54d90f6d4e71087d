"""Named queries of this subpackage: each takes the session and the folder of the tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm.byte_bpe import encoder, read_ranks, token_count
from feedpulse.llm.contamination import contamination
from feedpulse.llm.infilling import infilled, restored
from feedpulse.llm.lattice_dedup import linked_vectors
from feedpulse.llm.licenses import scan_licenses
from feedpulse.llm.line_dedup import without_repeated_chunks
from feedpulse.llm.main_text import fit_shapes, with_main_text
from feedpulse.llm.resampling import resampled
from feedpulse.llm.secret_scan import KINDS, scan_secrets
from feedpulse.llm.shingle_join import linked_documents
from feedpulse.llm.toxicity import fit_toxicity, score_toxicity
from feedpulse.llm.url_templates import judge_urls
from feedpulse.sources.tables import read_table


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of every document that repeats benchmark items, with a digest of the item ids."""
    found = contamination(read_table(spark, data_dir, "documents", ["doc_id", "text"]),
                          read_table(spark, data_dir, "benchmark", ["item_id", "text"]))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        "contaminated")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named in every document, and where the common licence phrases stand."""
    found = scan_licenses(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
    phrase_labels = F.transform("phrases", lambda p: p["label"])
    labels = F.concat(phrase_labels, F.transform("licenses", lambda d: d["label"]))
    sure = F.greatest(F.array_max(F.transform("licenses", lambda d: d["confidence"])),
                      F.when(F.size("phrases") > 0, 0.6), F.lit(0.0))
    starts = F.transform("phrases", lambda p: p["start"])

    def joined(names):
        return F.array_join(F.array_sort(F.array_distinct(names)), ",")

    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        joined(phrase_labels).alias("base_labels"), joined(labels).alias("labels"),
        sure.alias("score"))


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that a document with a smaller id has too."""
    return without_repeated_chunks(read_table(spark, data_dir, "documents", ["doc_id", "text"]))


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of credentials and random-looking strings in every document."""
    found = scan_secrets(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
    kinds = F.array(*[F.lit(k) for k in KINDS])

    def listed(spans):
        return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
            ":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")

    def number_of(kind):
        return F.size(F.filter("known", lambda s: s["kind"] == KINDS.index(kind))) \
            .cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", *map(number_of, KINDS[:3]),
                        F.sha2(listed("known"), 256).alias("base_sha256"),
                        listed(F.concat("known", "random")).alias("spans"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block for every page, by rule or else by the page's path template."""
    return judge_urls(read_table(spark, data_dir, "pages", ["page_id", "url"])) \
        .select("page_id", "host", "path", "rule", "verdict", "template", "blocked_share")


def shingle_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near copies of every document, by overlap of four-word shingles."""
    return linked_documents(read_table(spark, data_dir, "documents", ["doc_id", "text"]))


def byte_bpe_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encode, decode = encoder(spark, ranks)
    ids = read_table(spark, data_dir, "documents", ["doc_id", "text"]) \
        .select("doc_id", encode("text").alias("ids"))
    return ids.select("doc_id", token_count(F.col("ids")).alias("n_tokens"),
                      F.sha2("ids", 256).alias("ids_sha256"),
                      F.sha2(decode("ids"), 256).alias("decoded_sha256"))


def held_out() -> Column:
    """One document in five, by id, whose label no model is fitted on."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a model fitted without the held-out labels."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    labels = read_table(spark, data_dir, "labels", ["doc_id", "toxic"])
    scored = score_toxicity(docs, fit_toxicity(docs, labels.where(~held_out())))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_copy_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near copies of every embedding among those with its label."""
    found = linked_vectors(read_table(spark, data_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def infilling_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle text, with digests of it and of the text restored."""
    texts = infilled(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
    return texts.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
                        F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight and score of every document, and the rank of those drawn to resemble the benchmark."""
    return resampled(read_table(spark, data_dir, "documents", ["doc_id", "text"]),
                     read_table(spark, data_dir, "benchmark", ["text"])) \
        .select("doc_id", "n_features", "weight", "score", "rank")


def article_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page, without menus, notices, adverts and comments."""
    pages = read_table(spark, data_dir, "pages", ["page_id", "url", "html"])
    return with_main_text(pages, fit_shapes(pages)) \
        .withColumn("n_chars", F.char_length("text").cast("bigint"))
