-- Rows breaking NOT NULL or a varchar length of the relational schema.
SELECT 'staged_products' AS table_name, CAST(id AS VARCHAR) AS row_key, 'id' AS column_name, 'not_null' AS rule FROM staged_products WHERE id IS NULL
UNION ALL
SELECT 'staged_products', CAST(id AS VARCHAR), 'title', 'max_length' FROM staged_products WHERE length(title) > 2056
UNION ALL
SELECT 'staged_products', CAST(id AS VARCHAR), 'product_url', 'max_length' FROM staged_products WHERE length(product_url) > 2056
UNION ALL
SELECT 'staged_products', CAST(id AS VARCHAR), 'isbn', 'max_length' FROM staged_products WHERE length(isbn) > 2056
UNION ALL
SELECT 'staged_products', CAST(id AS VARCHAR), 'authors', 'max_length' FROM staged_products WHERE length(authors) > 2056
UNION ALL
SELECT 'staged_links', CAST(id AS VARCHAR), 'isbn', 'max_length' FROM staged_links WHERE length(isbn) > 1024
UNION ALL
SELECT 'staged_links', CAST(id AS VARCHAR), 'url', 'max_length' FROM staged_links WHERE length(url) > 1024
UNION ALL
SELECT 'staged_prices' AS table_name, CAST(id AS VARCHAR) AS row_key, 'id' AS column_name, 'not_null' AS rule FROM staged_prices WHERE id IS NULL
UNION ALL
SELECT 'staged_prices' AS table_name, CAST(id AS VARCHAR) AS row_key, 'url' AS column_name, 'not_null' AS rule FROM staged_prices WHERE url IS NULL
UNION ALL
SELECT 'staged_prices' AS table_name, CAST(id AS VARCHAR) AS row_key, 'price_text' AS column_name, 'not_null' AS rule FROM staged_prices WHERE price_text IS NULL
UNION ALL
SELECT 'staged_prices', CAST(id AS VARCHAR), 'url', 'max_length' FROM staged_prices WHERE length(url) > 255
UNION ALL
SELECT 'staged_prices', CAST(id AS VARCHAR), 'price_text', 'max_length' FROM staged_prices WHERE length(price_text) > 255
UNION ALL
SELECT 'products' AS table_name, CAST(id AS VARCHAR) AS row_key, 'id' AS column_name, 'not_null' AS rule FROM products WHERE id IS NULL
UNION ALL
SELECT 'products' AS table_name, CAST(id AS VARCHAR) AS row_key, 'title' AS column_name, 'not_null' AS rule FROM products WHERE title IS NULL
UNION ALL
SELECT 'products' AS table_name, CAST(id AS VARCHAR) AS row_key, 'isbn' AS column_name, 'not_null' AS rule FROM products WHERE isbn IS NULL
UNION ALL
SELECT 'products', CAST(id AS VARCHAR), 'isbn', 'max_length' FROM products WHERE length(isbn) > 255
UNION ALL
SELECT 'products', CAST(id AS VARCHAR), 'authors', 'max_length' FROM products WHERE length(authors) > 1024
UNION ALL
SELECT 'products', CAST(id AS VARCHAR), 'category', 'max_length' FROM products WHERE length(category) > 1024
UNION ALL
SELECT 'product_urls' AS table_name, CAST(id AS VARCHAR) AS row_key, 'id' AS column_name, 'not_null' AS rule FROM product_urls WHERE id IS NULL
UNION ALL
SELECT 'product_urls' AS table_name, CAST(id AS VARCHAR) AS row_key, 'product_id' AS column_name, 'not_null' AS rule FROM product_urls WHERE product_id IS NULL
UNION ALL
SELECT 'product_urls' AS table_name, CAST(id AS VARCHAR) AS row_key, 'currency_id' AS column_name, 'not_null' AS rule FROM product_urls WHERE currency_id IS NULL
UNION ALL
SELECT 'product_urls' AS table_name, CAST(id AS VARCHAR) AS row_key, 'url' AS column_name, 'not_null' AS rule FROM product_urls WHERE url IS NULL
UNION ALL
SELECT 'product_urls', CAST(id AS VARCHAR), 'url', 'max_length' FROM product_urls WHERE length(url) > 2048
UNION ALL
SELECT 'currencies' AS table_name, CAST(id AS VARCHAR) AS row_key, 'id' AS column_name, 'not_null' AS rule FROM currencies WHERE id IS NULL
UNION ALL
SELECT 'currencies' AS table_name, CAST(id AS VARCHAR) AS row_key, 'code' AS column_name, 'not_null' AS rule FROM currencies WHERE code IS NULL
UNION ALL
SELECT 'currencies', CAST(id AS VARCHAR), 'code', 'max_length' FROM currencies WHERE length(code) > 1024
UNION ALL
SELECT 'currencies', CAST(id AS VARCHAR), 'country', 'max_length' FROM currencies WHERE length(country) > 1024
UNION ALL
SELECT 'fx_rates' AS table_name, CAST(id AS VARCHAR) AS row_key, 'id' AS column_name, 'not_null' AS rule FROM fx_rates WHERE id IS NULL
UNION ALL
SELECT 'fx_rates' AS table_name, CAST(id AS VARCHAR) AS row_key, 'from_currency_id' AS column_name, 'not_null' AS rule FROM fx_rates WHERE from_currency_id IS NULL
UNION ALL
SELECT 'fx_rates' AS table_name, CAST(id AS VARCHAR) AS row_key, 'to_currency_id' AS column_name, 'not_null' AS rule FROM fx_rates WHERE to_currency_id IS NULL
UNION ALL
SELECT 'fx_rates' AS table_name, CAST(id AS VARCHAR) AS row_key, 'rate' AS column_name, 'not_null' AS rule FROM fx_rates WHERE rate IS NULL
UNION ALL
SELECT 'prices' AS table_name, CAST(id AS VARCHAR) AS row_key, 'id' AS column_name, 'not_null' AS rule FROM prices WHERE id IS NULL
UNION ALL
SELECT 'prices' AS table_name, CAST(id AS VARCHAR) AS row_key, 'product_id' AS column_name, 'not_null' AS rule FROM prices WHERE product_id IS NULL
UNION ALL
SELECT 'prices' AS table_name, CAST(id AS VARCHAR) AS row_key, 'currency_id' AS column_name, 'not_null' AS rule FROM prices WHERE currency_id IS NULL
UNION ALL
SELECT 'prices' AS table_name, CAST(id AS VARCHAR) AS row_key, 'amount' AS column_name, 'not_null' AS rule FROM prices WHERE amount IS NULL
UNION ALL
SELECT 'prices' AS table_name, CAST(id AS VARCHAR) AS row_key, 'observed_date' AS column_name, 'not_null' AS rule FROM prices WHERE observed_date IS NULL
UNION ALL
SELECT 'prices' AS table_name, CAST(id AS VARCHAR) AS row_key, 'observed_at' AS column_name, 'not_null' AS rule FROM prices WHERE observed_at IS NULL
