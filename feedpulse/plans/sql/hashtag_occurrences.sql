-- One row per non-empty tag of a post with a non-empty language.
SELECT hashtag, lang, post_id, user_id FROM (
  SELECT lang, post_id, user_id, unnest(hashtags) AS hashtag FROM posts WHERE lang IS NOT NULL AND lang <> '')
WHERE hashtag IS NOT NULL AND hashtag <> ''
