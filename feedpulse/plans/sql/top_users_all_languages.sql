-- Top 20 display names per lookup code and 60 s window every 20 s.
WITH l AS (
  SELECT line_no, line, regexp_replace(line, '\r$', '') AS c FROM language_lines
), f AS (
  SELECT line_no, line, c, CASE WHEN regexp_replace(c, '\t+$', '') = '' THEN []::VARCHAR[]
                            ELSE string_split(regexp_replace(c, '\t+$', ''), chr(9)) END AS f
  FROM l
), kept AS (
  SELECT line_no, f[2] AS lang, f[3] AS language_name FROM f
  WHERE NOT starts_with(c, 'ISO') AND c <> '' AND len(f) >= 3 AND f[2] <> ''
), lm AS (SELECT DISTINCT lang, language_name FROM kept),
w AS (
  SELECT p.lang, unnest(range((p.ts_ms // 20000) * 20000 - 40000, (p.ts_ms // 20000) * 20000 + 1, 20000)) AS window_start_ms,
         p.user_name
  FROM posts p JOIN lm ON p.lang = lm.lang
  WHERE p.user_name IS NOT NULL AND p.user_name <> ''
), c AS (
  SELECT lang, window_start_ms, user_name, count(*)::BIGINT AS n_posts FROM w GROUP BY ALL
)
SELECT * FROM (
  SELECT lang, window_start_ms, window_start_ms + 60000 AS window_end_ms,
         row_number() OVER (PARTITION BY lang, window_start_ms ORDER BY n_posts DESC, user_name)::BIGINT AS rank,
         n_posts, user_name
  FROM c) WHERE rank <= 20
