-- Log-log least-squares line of the latest USD price on the latest BRL price.
WITH latest AS (
  SELECT * FROM (SELECT p.*, row_number() OVER (PARTITION BY product_id, currency_id
                                                ORDER BY observed_at DESC, id DESC) AS rn
                 FROM prices p) WHERE rn = 1),
train AS (
  SELECT ln(h.amount) AS x, ln(f.amount) AS y
  FROM latest h JOIN latest f ON h.product_id = f.product_id
  WHERE h.currency_id = (SELECT id FROM currencies WHERE code = 'BRL')
    AND f.currency_id = (SELECT id FROM currencies WHERE code = 'USD')
    AND h.amount > 0 AND f.amount > 0
    AND h.product_id IN (SELECT id FROM products))
SELECT regr_intercept(y, x) AS intercept, regr_slope(y, x) AS slope,
       count(*) AS rows_used, regr_r2(y, x) AS r2
FROM train HAVING count(DISTINCT x) >= 2
