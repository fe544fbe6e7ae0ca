-- Highest-id staged product URL per ISBN, for every product of that ISBN, in BRL.
SELECT p.id AS product_id, (SELECT id FROM currencies WHERE code = 'BRL') AS currency_id, s.url
FROM products p JOIN (
  SELECT isbn, product_url AS url FROM (
    SELECT *, row_number() OVER (PARTITION BY isbn ORDER BY id DESC) AS rn
    FROM staged_products WHERE isbn IS NOT NULL AND product_url IS NOT NULL) WHERE rn = 1) s
  ON s.isbn = p.isbn
