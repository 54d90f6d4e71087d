"""Schemas of the feed's records, as Spark DDL strings."""

# A landed status as the jobs read it.  ``id`` and ``account.id`` are kept as VARIANT
# so that a JSON number can be told apart from a JSON string: only strings are ids.
STATUS_SCHEMA = (
    "id variant, content string, "
    "account struct<id: variant, display_name: string>, "
    "language string, created_at string, tags array<struct<name: string>>"
)

POST_SCHEMA = (
    "post_id bigint, text string, user_id bigint, user_name string, lang string, "
    "ts_ms bigint, hashtags array<string>"
)

POST_COLUMNS = ["post_id", "text", "user_id", "user_name", "lang", "ts_ms", "hashtags"]

LANGUAGE_LINES_SCHEMA = "line_no bigint, line string"

LANGUAGE_PAIRS_SCHEMA = "lang string, language_name string"

HASHTAG_TOTALS_SCHEMA = "hashtag string, lang string, counter bigint, post_ids array<bigint>"

STATUS_LINES_SCHEMA = "line_id bigint, received_at timestamp, source_file string, line string"
