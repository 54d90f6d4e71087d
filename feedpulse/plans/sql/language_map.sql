-- Distinct (code, English name) pairs of the language file.
WITH l AS (
  SELECT line_no, line, regexp_replace(line, '\r$', '') AS c FROM language_lines
), f AS (
  SELECT line_no, line, c, CASE WHEN regexp_replace(c, '\t+$', '') = '' THEN []::VARCHAR[]
                            ELSE string_split(regexp_replace(c, '\t+$', ''), chr(9)) END AS f
  FROM l
), kept AS (
  SELECT line_no, f[2] AS lang, f[3] AS language_name FROM f
  WHERE NOT starts_with(c, 'ISO') AND c <> '' AND len(f) >= 3 AND f[2] <> ''
)
SELECT DISTINCT lang, language_name FROM kept
