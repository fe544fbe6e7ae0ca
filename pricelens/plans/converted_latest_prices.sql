-- Latest price per product and currency, converted into BRL.
WITH home AS (SELECT id FROM currencies WHERE code = 'BRL'),
rates AS (
  SELECT from_currency_id AS currency_id, rate FROM (
    SELECT f.*, row_number() OVER (PARTITION BY from_currency_id ORDER BY f.id DESC) AS rn
    FROM fx_rates f, home WHERE f.to_currency_id = home.id AND f.from_currency_id <> home.id)
  WHERE rn = 1
  UNION ALL SELECT id, 1.0 FROM home),
latest AS (
  SELECT * FROM (SELECT p.*, row_number() OVER (PARTITION BY product_id, currency_id
                                                ORDER BY observed_at DESC, id DESC) AS rn
                 FROM prices p) WHERE rn = 1)
SELECT l.product_id, l.currency_id, l.amount, r.rate, l.amount * r.rate AS amount_home
FROM latest l JOIN rates r USING (currency_id)
