-- Staged offers paired with each product tracked at exactly their URL.
SELECT DISTINCT s.id, u.product_id FROM staged_prices s JOIN product_urls u ON u.url = s.url
