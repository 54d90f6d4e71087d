-- The 10 hashtags most often used in the same posts as each hashtag of a language.
WITH t AS (
  SELECT DISTINCT post_id, lang, i, tag FROM (
    SELECT post_id, lang, i, unnest(hashtags) AS tag
    FROM (SELECT *, row_number() OVER () AS i FROM posts WHERE lang <> ''))
  WHERE tag <> ''
), p AS (
  SELECT a.tag AS hashtag, a.lang, b.tag AS related_hashtag, count(DISTINCT a.post_id) AS n_posts
  FROM t a JOIN t b ON a.i = b.i AND a.tag <> b.tag GROUP BY ALL
), k AS (
  SELECT *, row_number() OVER (PARTITION BY hashtag, lang ORDER BY n_posts DESC, related_hashtag DESC) AS rank FROM p
)
SELECT hashtag, lang, rank::BIGINT AS rank, related_hashtag, n_posts::BIGINT AS n_posts FROM k WHERE rank <= 10
