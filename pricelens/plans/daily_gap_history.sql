-- Per product and day, the latest BRL and USD prices known at day end and their gap.
WITH cur AS (SELECT (SELECT id FROM currencies WHERE code = 'BRL') AS h,
                    (SELECT id FROM currencies WHERE code = 'USD') AS f),
rate AS (SELECT rate FROM fx_rates, cur WHERE from_currency_id = cur.f AND to_currency_id = cur.h
         ORDER BY id DESC LIMIT 1),
days AS (SELECT CAST(d AS DATE) AS day FROM
         (SELECT min(observed_date) lo, max(observed_date) hi FROM prices),
         generate_series(lo, hi, INTERVAL 1 DAY) g(d)),
obs AS (SELECT p.*, CASE WHEN currency_id = cur.h THEN 'h' ELSE 'f' END AS side
        FROM prices p, cur WHERE currency_id IN (cur.h, cur.f)),
known AS (
  SELECT o.product_id, d.day, o.side, o.amount,
         row_number() OVER (PARTITION BY o.product_id, d.day, o.side
                            ORDER BY o.observed_at DESC, o.id DESC) AS rn
  FROM obs o JOIN days d ON o.observed_date <= d.day)
SELECT h.product_id, h.day, h.amount AS home_price, f.amount AS foreign_price,
       f.amount * rate.rate AS converted_price,
       CASE WHEN f.amount * rate.rate = 0 THEN NULL
            ELSE 100 * (h.amount / (f.amount * rate.rate) - 1) END AS gap_pct
FROM known h JOIN known f ON h.product_id = f.product_id AND h.day = f.day, rate
WHERE h.rn = 1 AND f.rn = 1 AND h.side = 'h' AND f.side = 'f'
