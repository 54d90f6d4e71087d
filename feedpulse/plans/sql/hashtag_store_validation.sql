-- Stored rows that break an invariant, with the first problem.
SELECT hashtag, lang, problem FROM (
  SELECT hashtag, lang,
         CASE WHEN count(*) OVER (PARTITION BY hashtag, lang) > 1 THEN 'dup_key'
              WHEN hashtag = '' OR lang = '' THEN 'empty_key'
              WHEN counter < 1 THEN 'bad_counter'
              WHEN counter <> len(post_ids) THEN 'length_mismatch' END AS problem
  FROM tag_totals) WHERE problem IS NOT NULL
