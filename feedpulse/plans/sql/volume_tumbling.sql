-- Posts per 5 s interval, zero between the first and last non-empty interval.
WITH c AS (
  SELECT (ts_ms // 5000) * 5000 AS window_start_ms, count(*)::BIGINT AS n FROM posts GROUP BY ALL
), s AS (
  SELECT unnest(range(min(window_start_ms), max(window_start_ms) + 1, 5000)) AS window_start_ms FROM c
)
SELECT s.window_start_ms, s.window_start_ms + 5000 AS window_end_ms, coalesce(c.n, 0)::BIGINT AS n_posts
FROM s LEFT JOIN c USING (window_start_ms)
