-- Observations far from their group's lower median (groups of at least five rows).
WITH g AS (
  SELECT product_id, currency_id, count(*) AS n FROM prices GROUP BY 1, 2 HAVING count(*) >= 5),
ranked AS (
  SELECT p.product_id, p.currency_id, p.amount,
         row_number() OVER (PARTITION BY p.product_id, p.currency_id ORDER BY p.amount, p.id) AS r,
         g.n
  FROM prices p JOIN g USING (product_id, currency_id)),
med AS (SELECT product_id, currency_id, amount AS median_amount FROM ranked
        WHERE r = CAST(ceil(n / 2.0) AS BIGINT))
SELECT p.id, p.product_id, p.currency_id, p.amount, m.median_amount
FROM prices p JOIN med m USING (product_id, currency_id)
WHERE p.amount = 0 OR p.amount > 5 * m.median_amount OR p.amount < m.median_amount / 5
