-- Latest price of each product and currency in the newest batch, with that batch and without it.
WITH last AS (SELECT max(batch_id) AS batch_id FROM prices),
touched AS (
  SELECT product_id, currency_id, count(*) AS removed_rows
  FROM prices WHERE batch_id = (SELECT batch_id FROM last) GROUP BY ALL)
SELECT t.product_id, t.currency_id, t.removed_rows, arg_max(p.amount, (p.observed_at, p.id)) AS amount_before,
       arg_max(p.amount, (p.observed_at, p.id)) FILTER (p.batch_id IS DISTINCT FROM l.batch_id) AS amount_after,
       max(p.observed_at) FILTER (p.batch_id IS DISTINCT FROM l.batch_id) AS observed_at_after
FROM touched t JOIN prices p USING (product_id, currency_id) CROSS JOIN last l GROUP BY ALL
