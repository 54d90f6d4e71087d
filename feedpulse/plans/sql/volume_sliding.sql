-- Posts per 15 s window starting every 5 s, zero-filled between the first and last.
WITH c AS (
  SELECT (ts_ms // 5000) * 5000 AS window_start_ms, count(*)::BIGINT AS n FROM posts GROUP BY ALL
), w AS (
  SELECT unnest([window_start_ms - 10000, window_start_ms - 5000, window_start_ms]) AS window_start_ms, n FROM c
), wc AS (SELECT window_start_ms, sum(n) AS n FROM w GROUP BY ALL),
s AS (SELECT unnest(range(min(window_start_ms), max(window_start_ms) + 1, 5000)) AS window_start_ms FROM wc)
SELECT s.window_start_ms, s.window_start_ms + 15000 AS window_end_ms, coalesce(wc.n, 0)::BIGINT AS n_posts
FROM s LEFT JOIN wc USING (window_start_ms)
