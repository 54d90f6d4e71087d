-- Every stored total of language 'en'.
SELECT hashtag, lang, counter, post_ids FROM tag_totals WHERE lang = 'en'
