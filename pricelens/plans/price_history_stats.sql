-- Summary of each product's price history per currency.
SELECT product_id, currency_id, count(*) AS observations, count(DISTINCT observed_date) AS days,
       min(amount) AS min_amount, max(amount) AS max_amount, avg(amount) AS mean_amount,
       min(observed_at) AS first_observed_at, max(observed_at) AS last_observed_at
FROM prices GROUP BY product_id, currency_id
