-- The ten leading stored hashtags of 'en' as JSON lines.
SELECT rank, json_object('hashTag', hashtag, 'lang', lang, 'count', counter)::VARCHAR AS json FROM (
  SELECT row_number() OVER (ORDER BY counter DESC, hashtag DESC)::BIGINT AS rank, hashtag, lang, counter
  FROM tag_totals WHERE lang = 'en') WHERE rank <= 10
