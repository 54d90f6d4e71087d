-- Strictly parsed id, account id and creation time of every landed line.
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
)
SELECT line_id, post_id, user_id, ts_ms FROM t
