-- Highest-id staged link URL per ISBN, for every product of that ISBN, in USD.
SELECT p.id AS product_id, (SELECT id FROM currencies WHERE code = 'USD') AS currency_id, s.url
FROM products p JOIN (
  SELECT isbn, url FROM (
    SELECT *, row_number() OVER (PARTITION BY isbn ORDER BY id DESC) AS rn
    FROM staged_links WHERE isbn IS NOT NULL AND url IS NOT NULL) WHERE rn = 1) s
  ON s.isbn = p.isbn
