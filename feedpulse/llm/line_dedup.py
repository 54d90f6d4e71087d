"""Passages that many documents repeat, removed from all but the first.

A line ends at a line break or a sentence end.  Around every line, the fewest lines that
hold ``min_words`` words are taken twice: those from it onwards, and those up to it.  Two
documents that share a passage of that many words share such runs up to both ends of the
passage, whether it has one line or many.  A run that also stands in a document with a
smaller id goes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.llm.storage import Scratch, saved, sent_if_small
from feedpulse.llm.words import SEPARATORS, WORD, document_key, with_key, word_count

_OTHER = WORD.replace("[", "[^", 1)
_NO_WORD = WORD.replace("[", r"[^\n.?", 1)
_END = r"(?:[\n.?]++ *+|\z)"
# A line holds a word at least: what has none belongs to the line before.
LINE = rf"{_OTHER}*+[^\n.?]*+{_END}(?:{_NO_WORD}*+{_END})*+"
MIN_WORDS = 20


def _with_lines(docs: DataFrame) -> DataFrame:
    """Adds ``lines``: the text cut into pieces that give the text again when joined."""
    return docs.withColumn("lines", F.array_remove(F.regexp_extract_all(
        F.coalesce("text", F.lit("")), F.lit(LINE), F.lit(0)), ""))


def _run_length(i: Column, min_words: int, step: int) -> Column:
    """Lines from number i on, going by ``step``, until they hold min_words words; or null."""
    found, total = None, F.lit(0)
    for n in range(min_words):
        total = total + F.get("counts", i + n * step)
        found = (F if found is None else found).when(total >= min_words, n + 1)
    return found


def _with_runs(docs: DataFrame, min_words: int) -> DataFrame:
    """Adds ``runs``: first line (from 0), number of lines and print of each run.

    Prints are half a SHA-256 of the text without the blanks and punctuation around lines.
    """
    # First line and length are one number, so that equal runs are found by hashing.
    base = min_words + 1
    numbers = F.sequence(F.lit(0), F.size("counts") - 1)
    onwards = F.transform(numbers, lambda i: i * base + _run_length(i, min_words, 1))
    backwards = F.transform(numbers, lambda i: (i + 1) * base - _run_length(i, min_words, -1) * (base - 1))
    rows = (_with_lines(docs)
            .withColumn("lines", F.transform("lines", lambda x: F.btrim(x, F.lit(SEPARATORS))))
            .withColumn("counts", F.transform("lines", lambda x: word_count(x).cast("int")))
            .withColumn("codes", F.array_distinct(F.array_compact(F.concat(onwards, backwards)))))
    return rows.withColumn("runs", F.when(F.size("lines") > 0, F.transform("codes", lambda c: F.struct(
        F.floor(c / base).cast("int").alias("first"), (c % base).alias("n"),
        F.substring(F.unhex(F.sha2(F.array_join(F.slice(
            "lines", F.floor(c / base).cast("int") + 1, c % base), "\n").cast("binary"), 256)), 1, 16)
        .alias("print"))))).drop("lines", "counts", "codes")


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Lines to remove: key (of the document row), lines_to_remove (their numbers in the document, from 0).

    docs: doc_id (a number), text.  A line goes if it lies in a passage of ``min_words``
    words or more that a document with a smaller id has too.  Repeats inside one document
    stay, and so do those that only rows without an id or with the same id share.
    """
    with Scratch(docs.sparkSession) as scratch:
        runs = scratch.saved(_with_runs(with_key(docs).where("doc_id IS NOT NULL"), min_words)
                             .select("key", "runs"), "passage-prints").select("key", F.inline("runs"))
        repeated = scratch.saved(
            runs.groupBy("print").agg(F.min("key.id").alias("owner"), F.max("key.id").alias("last"))
            .where("owner < last").drop("last"), "repeated-prints")
        # Repeated prints grow with the documents, so they are dealt out like the runs at any size.
        return saved(
            runs.join(repeated.hint("merge"), "print").where("key.id > owner")
            .select("key", F.explode(F.sequence("first", F.col("first") + F.col("n") - 1)).alias("line"))
            .groupBy("key").agg(F.collect_set("line").alias("lines_to_remove")), "removed-lines")


def cut_texts(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """One row for each row of docs: doc (the row as it was), text without repeated passages, removed_chars.

    Null texts stay null; a text that is one repeated passage becomes empty.
    """
    gone = repeated_lines(docs, min_words)
    rows = docs.select(F.struct("*").alias("doc"), document_key().alias("key")) \
        .join(sent_if_small(gone), "key", "left")
    changed = F.col("lines_to_remove").isNotNull()
    rows = _with_lines(rows.withColumn("text", F.when(changed, F.col("doc.text"))))
    numbers = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "lines_to_remove")
    kept = F.array_join(F.transform(numbers, lambda i: F.get("lines", i)), "")
    # A generated row, so that a filter on the new text doesn't cut every text again for each condition.
    return rows.select("doc", F.explode(F.array(F.when(changed, kept).otherwise(F.col("doc.text")))).alias("text")) \
        .withColumn("removed_chars", F.coalesce(
            F.char_length("doc.text") - F.char_length("text"), F.lit(0)).cast("bigint"))


def without_repeated_chunks(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The rows and columns of docs with repeated passages cut out of ``text``.

    ``removed_chars`` counts the characters cut; it takes the place of a column of that name.
    """
    others = [c for c in docs.columns if c != "removed_chars"]
    return cut_texts(docs, min_words).select(
        *[F.col("text") if c == "text" else F.col("doc").getField(c).alias(c) for c in others], "removed_chars")
