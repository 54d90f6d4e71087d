-- Lines, failures, repeats and exact delays per minute of landing, empty minutes included.
WITH s AS (
  SELECT line_id, received_at, source_file, line,
         CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END AS is_object
  FROM status_lines
), g AS (
  SELECT *, CASE WHEN is_object THEN line::JSON END AS j FROM s
), f AS (
  SELECT *,
    CASE WHEN is_object AND json_type(j, '$.id') = 'VARCHAR'
              AND regexp_full_match(j ->> '$.id', '[+-]?[0-9]+')
         THEN TRY_CAST(j ->> '$.id' AS BIGINT) END AS post_id,
    CASE WHEN is_object AND json_type(j, '$.account.id') = 'VARCHAR'
              AND regexp_full_match(j ->> '$.account.id', '[+-]?[0-9]+')
         THEN TRY_CAST(j ->> '$.account.id' AS BIGINT) END AS user_id,
    CASE WHEN is_object THEN regexp_replace(j ->> '$.created_at', '\[[^\]]*\]$', '') END AS ca
  FROM g
), t AS (
  SELECT *,
    CASE WHEN regexp_full_match(ca, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})')
      THEN epoch_ms(try_strptime(substr(ca, 1, 16) || ':' ||
                                 coalesce(nullif(regexp_extract(ca, 'T\d{2}:\d{2}:(\d{2})', 1), ''), '00'),
                                 '%Y-%m-%dT%H:%M:%S'))
           + coalesce(TRY_CAST(rpad(regexp_extract(ca, '\.(\d{1,9})', 1), 3, '0')[1:3] AS BIGINT), 0)
           - CASE WHEN ca LIKE '%Z' THEN 0
                  ELSE (CASE WHEN regexp_extract(ca, '([+-])\d{2}:\d{2}$', 1) = '-' THEN -1 ELSE 1 END)
                       * (CAST(regexp_extract(ca, '[+-](\d{2}):\d{2}$', 1) AS BIGINT) * 3600000
                          + CAST(regexp_extract(ca, '[+-]\d{2}:(\d{2})$', 1) AS BIGINT) * 60000) END
    END AS ts_ms
  FROM f
), r AS (
  SELECT *,
    CASE WHEN NOT is_object THEN 'bad_json'
         WHEN post_id IS NULL THEN 'bad_id'
         WHEN json_type(j, '$.account') IS DISTINCT FROM 'OBJECT' THEN 'no_account'
         WHEN user_id IS NULL THEN 'bad_account_id'
         WHEN coalesce(json_type(j, '$.content'), 'NULL') = 'NULL' THEN 'no_content'
         WHEN json_type(j, '$.tags') IS DISTINCT FROM 'ARRAY' THEN 'no_tags'
         WHEN list_bool_or(list_transform(json_extract(j, '$.tags[*]'),
                                          lambda x: coalesce(json_type(x), 'NULL') = 'NULL')) THEN 'null_tag'
         WHEN ts_ms IS NULL THEN 'bad_created_at' END AS reason
  FROM t
), ln AS (
  SELECT line_id, post_id, reason IS NULL AS ok, epoch_ms(received_at) // 60000 * 60000 AS w,
         epoch_ms(received_at) - ts_ms AS delay
  FROM r
), m AS (
  SELECT *, ok AND min(CASE WHEN ok THEN line_id END) OVER (PARTITION BY post_id, ok) < line_id AS again FROM ln
), a AS (
  SELECT w, count(*) AS n_lines, count(*) FILTER (NOT ok) AS n_rejected, count(*) FILTER (again) AS n_redelivered,
         quantile_disc(delay, 0.5) FILTER (ok) AS median_delay_ms,
         quantile_disc(delay, 0.99) FILTER (ok) AS p99_delay_ms, max(delay) FILTER (ok) AS max_delay_ms
  FROM m GROUP BY w
), spine AS (SELECT unnest(range(min(w), max(w) + 1, 60000)) AS w FROM a)
SELECT s.w::BIGINT AS window_start_ms, coalesce(n_lines, 0)::BIGINT AS n_lines,
       coalesce(n_rejected, 0)::BIGINT AS n_rejected, coalesce(n_redelivered, 0)::BIGINT AS n_redelivered,
       median_delay_ms, p99_delay_ms, max_delay_ms
FROM spine s LEFT JOIN a ON a.w = s.w
