-- Refresh requests ordered by (isbn, url); the first two million are admitted.
WITH req AS (
  SELECT u.url, min(p.isbn) AS isbn FROM product_urls u JOIN products p ON p.id = u.product_id
  WHERE NOT contains(u.url, 'picassoRedirect') GROUP BY u.url)
SELECT url, isbn, position, position <= 2000000 AS admitted FROM (
  SELECT url, isbn, row_number() OVER (ORDER BY isbn, url) AS position FROM req)
