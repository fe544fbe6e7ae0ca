-- Chained index of matched products: geometric means of price ratios from month to month.
WITH monthly AS (
  SELECT product_id, currency_id, CAST(date_trunc('month', observed_at) AS DATE) AS month,
         arg_max(amount, (observed_at, id)) AS amount
  FROM prices WHERE amount > 0 AND isfinite(amount) GROUP BY ALL),
months AS (
  SELECT currency_id, month, lag(month) OVER (PARTITION BY currency_id ORDER BY month) AS before
  FROM (SELECT DISTINCT currency_id, month FROM monthly)),
ratios AS (
  SELECT m.currency_id, m.month, count(*) AS matched, avg(ln(a.amount / b.amount)) AS change
  FROM months m
  JOIN monthly a ON a.currency_id = m.currency_id AND a.month = m.month
  JOIN monthly b ON b.currency_id = m.currency_id AND b.month = m.before AND b.product_id = a.product_id
  GROUP BY ALL)
SELECT m.currency_id, m.month, coalesce(r.matched, 0) AS matched_products,
       100 * exp(sum(coalesce(r.change, 0)) OVER (PARTITION BY m.currency_id ORDER BY m.month)) AS price_index
FROM months m LEFT JOIN ratios r USING (currency_id, month)
