"""Word and key expressions that several text operators share."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ASCII characters that end a word: everything but digits and letters.
SEPARATORS = "".join(chr(c) for c in range(128) if not chr(c).isalnum())
# One word of text whose A-Z are not yet lowered.
WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]"

_FROM = string.ascii_uppercase + SEPARATORS
_TO = string.ascii_lowercase + " " * len(SEPARATORS)


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only; other alphabets keep their case."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def word_list(text: Column) -> Column:
    """Lower-cased words (ASCII digits and letters, and everything beyond ASCII); null has none."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), _FROM, _TO), " "), "")


def word_count(text: Column) -> Column:
    """Number of words of ``word_list`` without building the list."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD + "+")), F.lit(0)).cast("bigint")


def document_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """Join key of one document row.

    Rows with a null id or an id used twice with different texts stay apart; exact
    repeats of a row share the key and therefore the result.
    """
    return F.struct(F.col(doc_id).alias("id"), F.xxhash64(text).alias("text"))


def with_key(docs: DataFrame) -> DataFrame:
    """Only the id, the text and the key of each row, so extra columns cannot clash."""
    return docs.select("doc_id", "text", document_key().alias("key"))
