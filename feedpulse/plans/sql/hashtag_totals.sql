-- Counter and ascending post id list per (hashtag, lang).
WITH occ AS (
  SELECT hashtag, lang, post_id FROM (
    SELECT lang, post_id, unnest(hashtags) AS hashtag FROM posts WHERE lang IS NOT NULL AND lang <> '')
  WHERE hashtag IS NOT NULL AND hashtag <> '')
SELECT hashtag, lang, count(*)::BIGINT AS counter, list(post_id ORDER BY post_id) AS post_ids
FROM occ GROUP BY hashtag, lang
