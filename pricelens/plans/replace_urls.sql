-- Product URLs after replacing, by product and currency, with the staged home and foreign URLs.
WITH incoming AS (
  SELECT p.id AS product_id, (SELECT id FROM currencies WHERE code = 'BRL') AS currency_id, s.url
  FROM products p JOIN (
    SELECT isbn, product_url AS url FROM (
      SELECT *, row_number() OVER (PARTITION BY isbn ORDER BY id DESC) AS rn
      FROM staged_products WHERE isbn IS NOT NULL AND product_url IS NOT NULL) WHERE rn = 1) s
    ON s.isbn = p.isbn
  UNION ALL
  SELECT p.id, (SELECT id FROM currencies WHERE code = 'USD'), s.url
  FROM products p JOIN (
    SELECT isbn, url FROM (
      SELECT *, row_number() OVER (PARTITION BY isbn ORDER BY id DESC) AS rn
      FROM staged_links WHERE isbn IS NOT NULL AND url IS NOT NULL) WHERE rn = 1) s
    ON s.isbn = p.isbn)
SELECT product_id, currency_id, url FROM product_urls u
WHERE NOT EXISTS (SELECT 1 FROM incoming i WHERE i.product_id = u.product_id
                  AND i.currency_id = u.currency_id)
UNION ALL SELECT product_id, currency_id, url FROM incoming
