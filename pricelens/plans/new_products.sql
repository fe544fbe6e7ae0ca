-- Staged ISBNs not in the catalogue, with the lowest staged id's title and authors.
SELECT isbn, id AS staged_id, title, authors FROM (
  SELECT *, row_number() OVER (PARTITION BY isbn ORDER BY id) AS rn
  FROM staged_products s
  WHERE isbn IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.isbn = s.isbn))
WHERE rn = 1
