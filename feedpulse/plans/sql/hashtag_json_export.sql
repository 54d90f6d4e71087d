-- Stored totals as JSON objects under hashTag, lang and count.
SELECT hashtag, lang, json_object('hashTag', hashtag, 'lang', lang, 'count', counter)::VARCHAR AS json
FROM tag_totals
