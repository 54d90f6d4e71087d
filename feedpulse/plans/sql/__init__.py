"""Reference SQL (DuckDB dialect) stating what some named queries return.

Each ``NAME.sql`` file reads the feed's tables registered as views under their own
names (``posts``, ``language_lines``, ``tag_totals``, ...).  The tests run these
against the same Parquet files and compare with the Spark queries.
"""

from __future__ import annotations

from importlib import resources

# Streaming queries whose final result equals a batch query's.
SAME_AS = {
    "stream_top_languages": "top_languages_sliding",
    "stream_top_languages_tumbling": "top_languages_tumbling",
    "stream_top_users": "top_users_sliding",
    "stream_hashtag_store": "hashtag_store_merge",
    "stream_top_languages_by_arrival": "top_languages_by_arrival",
}


def reference_sql() -> dict[str, str]:
    files = resources.files(__name__)
    texts = {f.name[:-4]: f.read_text() for f in files.iterdir() if f.name.endswith(".sql")}
    for query, twin in SAME_AS.items():
        texts[query] = texts[twin]
    return {name: sql for name, sql in texts.items() if not name.startswith("_")}
