-- Both volume grains of one stream: 'batch' (5 s) and 'window' (15 s every 5 s).
WITH c AS (
  SELECT (ts_ms // 5000) * 5000 AS window_start_ms, count(*)::BIGINT AS n FROM posts GROUP BY ALL
), w AS (
  SELECT unnest([window_start_ms - 10000, window_start_ms - 5000, window_start_ms]) AS window_start_ms, n FROM c
), wc AS (SELECT window_start_ms, sum(n) AS n FROM w GROUP BY ALL),
sb AS (SELECT unnest(range(min(window_start_ms), max(window_start_ms) + 1, 5000)) AS window_start_ms FROM c),
sw AS (SELECT unnest(range(min(window_start_ms), max(window_start_ms) + 1, 5000)) AS window_start_ms FROM wc)
SELECT 'batch' AS grain, sb.window_start_ms, sb.window_start_ms + 5000 AS window_end_ms, coalesce(c.n, 0)::BIGINT AS n_posts
FROM sb LEFT JOIN c USING (window_start_ms)
UNION ALL
SELECT 'window', sw.window_start_ms, sw.window_start_ms + 15000, coalesce(wc.n, 0)::BIGINT
FROM sw LEFT JOIN wc USING (window_start_ms)
