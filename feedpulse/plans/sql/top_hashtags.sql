-- The ten leading stored hashtags of 'en'.
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY counter DESC, lang DESC, hashtag DESC)::BIGINT AS rank,
         hashtag, lang, counter
  FROM tag_totals WHERE lang = 'en') WHERE rank <= 10
