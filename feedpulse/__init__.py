"""feedpulse: Spark jobs over a public social-post feed.

The library turns landed JSON statuses into a typed post table, counts posts over
tumbling and sliding event-time windows, ranks the leading languages and the most
active display names of a language, and keeps a durable per-language hashtag store
with top-k readers.  Every operator is a plain ``DataFrame -> DataFrame`` function,
so the same code serves batch backfills and Structured Streaming micro-batches.
"""

__version__ = "0.1.0"
