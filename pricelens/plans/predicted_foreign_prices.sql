-- Foreign price predicted from the log-log line for books priced only at home.
WITH cur AS (SELECT (SELECT id FROM currencies WHERE code = 'BRL') AS h,
                    (SELECT id FROM currencies WHERE code = 'USD') AS f),
model AS (/*include foreign_price_model*/),
rate AS (SELECT max_by(rate, id) AS rate FROM fx_rates, cur
         WHERE from_currency_id = cur.f AND to_currency_id = cur.h),
home AS (
  SELECT product_id, amount FROM (
    SELECT p.*, row_number() OVER (PARTITION BY product_id ORDER BY observed_at DESC, id DESC) rn
    FROM prices p, cur WHERE currency_id = cur.h) WHERE rn = 1)
SELECT h.product_id, h.amount AS home_price,
       exp(model.intercept + model.slope * ln(h.amount)) AS predicted_foreign_price,
       exp(model.intercept + model.slope * ln(h.amount)) * rate.rate AS predicted_converted
FROM home h, model, rate, cur
WHERE h.amount > 0 AND h.product_id IN (SELECT id FROM products)
  AND NOT EXISTS (SELECT 1 FROM prices p WHERE p.product_id = h.product_id AND p.currency_id = cur.f)
