-- Every stored hashtag of 'en', ranked by counter, lang, hashtag, all descending.
SELECT row_number() OVER (ORDER BY counter DESC, lang DESC, hashtag DESC)::BIGINT AS rank,
       hashtag, lang, counter
FROM tag_totals WHERE lang = 'en'
