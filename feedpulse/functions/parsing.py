"""Strict scalar parsers for status fields, written as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign followed by ASCII digits only: no spaces, no decimal point.
_SIGNED_DIGITS = r"\A[+-]?[0-9]+\z"

# ISO-8601 local date-time with optional seconds and up to nine fraction digits,
# followed by a mandatory zone: 'Z' or a +hh:mm offset.
_INSTANT_PATTERN = "yyyy-MM-dd'T'HH:mm[:ss][.SSSSSSSSS]XXX"

# A trailing region name such as "[Europe/Paris]" after the offset.
_REGION_SUFFIX = r"\[[^\]]+\]\z"

# What the date-time parser would accept too loosely: a fraction needs seconds before it.
_INSTANT_SHAPE = (r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]{1,9})?)?"
                  r"(?:Z|[+-][0-9]{2}:[0-9]{2})\z")


def strict_long(text: Column) -> Column:
    """A string of an optional sign and ASCII digits that fits a signed 64-bit integer.

    Anything else (padding, decimals, empty strings, overflow) gives null.  A bare
    ``try_cast`` would accept surrounding spaces, hence the pattern guard.
    """
    return F.when(text.rlike(_SIGNED_DIGITS), text.try_cast("bigint"))


def json_string_long(value: Column) -> Column:
    """Parse a VARIANT holding a JSON string as a strict 64-bit integer.

    JSON numbers, objects and nulls give null: an id must arrive as a string.
    """
    as_text = F.try_variant_get(value, "$", "string")
    return F.when(F.schema_of_variant(value) == F.lit("STRING"), strict_long(as_text))


def iso_instant_ms(text: Column) -> Column:
    """ISO-8601 date-time with a mandatory zone to epoch milliseconds.

    Accepts 'Z' or a +hh:mm offset, an optional [Region] suffix and up to nine
    fraction digits (truncated to milliseconds).  A missing zone, a bare date or an
    impossible calendar date gives null.
    """
    stripped = F.regexp_replace(text, _REGION_SUFFIX, "")
    return F.when(stripped.rlike(_INSTANT_SHAPE),
                  F.unix_millis(F.try_to_timestamp(stripped, F.lit(_INSTANT_PATTERN))))
