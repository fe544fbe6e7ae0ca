-- Latest BRL and USD price side by side per catalogue product.
WITH cur AS (SELECT (SELECT id FROM currencies WHERE code = 'BRL') AS h,
                    (SELECT id FROM currencies WHERE code = 'USD') AS f),
latest AS (
  SELECT * FROM (SELECT p.*, row_number() OVER (PARTITION BY product_id, currency_id
                                                ORDER BY observed_at DESC, id DESC) AS rn
                 FROM prices p) WHERE rn = 1)
SELECT h.product_id, h.amount AS home_price, f.amount AS foreign_price, h.sales_rank AS home_rank
FROM latest h JOIN latest f ON h.product_id = f.product_id, cur
WHERE h.currency_id = cur.h AND f.currency_id = cur.f
  AND h.product_id IN (SELECT id FROM products)
