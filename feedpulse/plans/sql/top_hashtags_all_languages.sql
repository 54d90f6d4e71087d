-- The ten leading stored hashtags of every language.
SELECT * FROM (
  SELECT row_number() OVER (PARTITION BY lang ORDER BY counter DESC, hashtag DESC)::BIGINT AS rank,
         hashtag, lang, counter
  FROM tag_totals) WHERE rank <= 10
