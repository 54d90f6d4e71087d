"""Eleven hand-made posts with hand-worked window results, and a small lookup.

Times are seconds after 2024-01-01T00:00:00Z.  Names and tags are made up.
"""

T0 = 1_704_067_200_000

POSTS = [
    (1, 0, 1, "Ana", "en", ["news", "spark"]),
    (2, 5, 2, "Ana", "en", ["news"]),
    (3, 10, 3, "Bo", "de", ["news"]),
    (4, 19.999, 4, "", "en", []),
    (5, 20, 5, "Cy", "en", ["News", "spark", "spark"]),
    (6, 25, 6, None, "en", ["art"]),
    (7, 30, 7, "Di", None, ["news"]),
    (8, 35, 8, "Ed", "zh-TW", ["news"]),
    (9, 45, 9, " ", "en", []),
    (10, 59.999, 3, "Bo", "fr", []),
    (11, 125, 1, "Ana", "en", ["news"]),
]

LOOKUP = [
    ("en", "English"), ("de", "German"), ("de", "German"), ("fr", "French"), ("fr", "French"),
    ("es", "Spanish; Castilian"), ("ja", "Japanese"), ("it", "Italian"), ("zh", "Chinese"),
    ("zh", "Chinese"), ("zu", "Zulu"),
]


def posts_df(spark):
    rows = [(pid, f"post {pid}", uid, name, lang, T0 + int(round(t * 1000)), tags)
            for pid, t, uid, name, lang, tags in POSTS]
    return spark.createDataFrame(
        rows, "post_id bigint, text string, user_id bigint, user_name string, lang string, "
              "ts_ms bigint, hashtags array<string>")


def language_lines_df(spark):
    lines = ["ISO 639-2\tISO 639-1\tEnglish\tFrench\tGerman"]
    lines += [f"x{i:02d}\t{code}\t{name}\tfr\tde" for i, (code, name) in enumerate(LOOKUP)]
    return spark.createDataFrame(list(enumerate(lines, start=1)), "line_no bigint, line string")


def end_s(window_end_ms: int) -> float:
    return (window_end_ms - T0) / 1000
