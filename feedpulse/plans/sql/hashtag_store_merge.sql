-- The stored totals after upserting every post's hashtag uses.
WITH occ AS (
  SELECT hashtag, lang, post_id FROM (
    SELECT lang, post_id, unnest(hashtags) AS hashtag FROM posts WHERE lang IS NOT NULL AND lang <> '')
  WHERE hashtag IS NOT NULL AND hashtag <> ''),
new AS (SELECT hashtag, lang, count(*)::BIGINT AS counter, list(post_id ORDER BY post_id) AS post_ids
        FROM occ GROUP BY hashtag, lang)
SELECT coalesce(t.hashtag, n.hashtag) AS hashtag, coalesce(t.lang, n.lang) AS lang,
       (coalesce(t.counter, 0) + coalesce(n.counter, 0))::BIGINT AS counter,
       list_concat(coalesce(t.post_ids, []::BIGINT[]), coalesce(n.post_ids, []::BIGINT[])) AS post_ids
FROM tag_totals t FULL OUTER JOIN new n ON t.hashtag = n.hashtag AND t.lang = n.lang
