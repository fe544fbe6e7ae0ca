-- Primary-key values occurring more than once.
SELECT 'staged_products' AS table_name, id AS key_value, count(*) AS occurrences FROM staged_products WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2
UNION ALL
SELECT 'staged_links' AS table_name, id AS key_value, count(*) AS occurrences FROM staged_links WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2
UNION ALL
SELECT 'staged_prices' AS table_name, id AS key_value, count(*) AS occurrences FROM staged_prices WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2
UNION ALL
SELECT 'products' AS table_name, id AS key_value, count(*) AS occurrences FROM products WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2
UNION ALL
SELECT 'product_urls' AS table_name, id AS key_value, count(*) AS occurrences FROM product_urls WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2
UNION ALL
SELECT 'currencies' AS table_name, id AS key_value, count(*) AS occurrences FROM currencies WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2
UNION ALL
SELECT 'fx_rates' AS table_name, id AS key_value, count(*) AS occurrences FROM fx_rates WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2
UNION ALL
SELECT 'prices' AS table_name, id AS key_value, count(*) AS occurrences FROM prices WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2
