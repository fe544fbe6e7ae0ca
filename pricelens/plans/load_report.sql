-- Every staged batch with its size, load status and attempts.
WITH src AS (
  SELECT 'staged_products' AS source, batch_id, count(*) AS staged_rows FROM staged_products GROUP BY batch_id
  UNION ALL
  SELECT 'staged_prices', batch_id, count(*) FROM staged_prices GROUP BY batch_id),
logs AS (
  SELECT CASE WHEN loader = 'load_catalog' THEN 'staged_products' ELSE 'staged_prices' END AS source,
         batch_id, count(*) AS attempts, bool_or(complete) AS ok, max(as_of) AS last_attempt
  FROM load_log WHERE loader IN ('load_catalog', 'load_prices', 'load_prices_for_country')
  GROUP BY 1, 2)
SELECT s.source, s.batch_id, s.staged_rows, coalesce(l.attempts, 0) AS attempts,
       CASE WHEN l.ok THEN 'loaded' WHEN l.attempts > 0 THEN 'failed' ELSE 'pending' END AS status,
       l.last_attempt
FROM src s LEFT JOIN logs l ON l.source = s.source AND l.batch_id IS NOT DISTINCT FROM s.batch_id
