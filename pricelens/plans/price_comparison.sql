-- Books ranked by how much dearer the latest home price is than the converted foreign one.
WITH cur AS (SELECT (SELECT id FROM currencies WHERE code = 'BRL') AS h,
                    (SELECT id FROM currencies WHERE code = 'USD') AS f),
rate AS (SELECT rate FROM fx_rates, cur
         WHERE from_currency_id = cur.f AND to_currency_id = cur.h
         ORDER BY id DESC LIMIT 1),
latest AS (
  SELECT * FROM (SELECT p.*, row_number() OVER (PARTITION BY product_id, currency_id
                                                ORDER BY observed_at DESC, id DESC) AS rn
                 FROM prices p) WHERE rn = 1),
pairs AS (
  SELECT pr.id AS product_id, pr.title, pr.isbn, pr.authors, h.sales_rank,
         h.amount AS home_price, f.amount AS foreign_price,
         f.amount * rate.rate AS converted_price
  FROM products pr
  JOIN latest h ON h.product_id = pr.id
  JOIN latest f ON f.product_id = pr.id
  CROSS JOIN cur CROSS JOIN rate
  WHERE h.currency_id = cur.h AND f.currency_id = cur.f),
per_isbn AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY isbn ORDER BY product_id) AS rn
                 FROM pairs) WHERE rn = 1),
links AS (
  SELECT product_id, currency_id, url FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, currency_id ORDER BY id DESC) AS rn
    FROM product_urls) WHERE rn = 1)
SELECT p.title, p.isbn, p.authors, p.sales_rank, p.home_price, p.foreign_price,
       p.converted_price, hl.url AS home_url, fl.url AS foreign_url,
       100 * (p.home_price / p.converted_price - 1) AS gap_pct
FROM per_isbn p CROSS JOIN cur
LEFT JOIN links hl ON hl.product_id = p.product_id AND hl.currency_id = cur.h
LEFT JOIN links fl ON fl.product_id = p.product_id AND fl.currency_id = cur.f
WHERE p.home_price < 2.0 * p.converted_price
ORDER BY gap_pct DESC, isbn
