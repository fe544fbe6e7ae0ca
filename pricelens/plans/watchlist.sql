-- Every tracked URL of a known product with its ISBN.
SELECT p.isbn, u.url FROM product_urls u JOIN products p ON p.id = u.product_id ORDER BY p.isbn
