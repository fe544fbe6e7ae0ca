-- Tracked URLs without a price in their currency during the seven days up to the latest observation.
WITH known AS (SELECT max(observed_at) AS t FROM prices)
SELECT u.id AS url_id, u.product_id, u.currency_id, u.url,
       (SELECT max(p.observed_at) FROM prices p, known
        WHERE p.product_id = u.product_id AND p.currency_id = u.currency_id
          AND p.observed_at <= known.t) AS last_observed_at
FROM product_urls u, known
WHERE NOT EXISTS (SELECT 1 FROM prices p WHERE p.product_id = u.product_id
                    AND p.currency_id = u.currency_id
                    AND p.observed_at > known.t - INTERVAL 7 DAY)
