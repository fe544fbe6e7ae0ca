-- The remaining product of each ISBN, the ids merged into it, and its URLs and observations afterwards.
WITH kept AS (SELECT id, isbn, min(id) OVER (PARTITION BY isbn) AS kept_id FROM products),
several AS (SELECT DISTINCT kept_id FROM kept WHERE id <> kept_id),
links AS (
  SELECT k.kept_id, count(*) AS urls FROM (
    SELECT k.kept_id, u.currency_id, u.url, CASE WHEN s.kept_id IS NULL THEN u.id END AS own
    FROM product_urls u JOIN kept k ON k.id = u.product_id LEFT JOIN several s ON s.kept_id = k.kept_id
    GROUP BY ALL) k GROUP BY 1),
seen AS (SELECT k.kept_id, count(*) AS observations FROM prices p JOIN kept k ON k.id = p.product_id GROUP BY 1)
SELECT k.kept_id AS product_id, k.isbn,
       coalesce(list(k.id ORDER BY k.id) FILTER (k.id <> k.kept_id), []) AS merged_ids,
       coalesce(any_value(l.urls), 0) AS urls, coalesce(any_value(s.observations), 0) AS observations
FROM kept k LEFT JOIN links l ON l.kept_id = k.kept_id LEFT JOIN seen s ON s.kept_id = k.kept_id
GROUP BY k.kept_id, k.isbn
