-- Staged price rows a load rejects: unknown currency, bad amount, then unknown URL.
WITH parsed AS (SELECT id, status FROM (/*include parse_price_text*/))
SELECT s.id, s.batch_id,
       CASE WHEN p.status = 'unknown_currency' THEN 'unknown_currency'
            WHEN p.status = 'bad_amount' THEN 'bad_amount'
            ELSE 'unknown_url' END AS reason
FROM staged_prices s JOIN parsed p USING (id)
WHERE p.status <> 'no_offer'
  AND (p.status <> 'ok' OR NOT EXISTS (SELECT 1 FROM product_urls u WHERE u.url = s.url))
