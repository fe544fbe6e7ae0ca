-- References of the six foreign keys that match no target row.
SELECT 'prices' AS child_table, 'product_id' AS child_column, id AS row_id, product_id AS missing_value FROM prices WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM products WHERE id IS NOT NULL)
UNION ALL
SELECT 'product_urls' AS child_table, 'product_id' AS child_column, id AS row_id, product_id AS missing_value FROM product_urls WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM products WHERE id IS NOT NULL)
UNION ALL
SELECT 'prices' AS child_table, 'currency_id' AS child_column, id AS row_id, currency_id AS missing_value FROM prices WHERE currency_id IS NOT NULL AND currency_id NOT IN (SELECT id FROM currencies WHERE id IS NOT NULL)
UNION ALL
SELECT 'product_urls' AS child_table, 'currency_id' AS child_column, id AS row_id, currency_id AS missing_value FROM product_urls WHERE currency_id IS NOT NULL AND currency_id NOT IN (SELECT id FROM currencies WHERE id IS NOT NULL)
UNION ALL
SELECT 'fx_rates' AS child_table, 'from_currency_id' AS child_column, id AS row_id, from_currency_id AS missing_value FROM fx_rates WHERE from_currency_id IS NOT NULL AND from_currency_id NOT IN (SELECT id FROM currencies WHERE id IS NOT NULL)
UNION ALL
SELECT 'fx_rates' AS child_table, 'to_currency_id' AS child_column, id AS row_id, to_currency_id AS missing_value FROM fx_rates WHERE to_currency_id IS NOT NULL AND to_currency_id NOT IN (SELECT id FROM currencies WHERE id IS NOT NULL)
