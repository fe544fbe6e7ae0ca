-- Observations whose amount differs from the previous observation of the same group.
SELECT id, product_id, currency_id, observed_at, prev AS previous_amount, amount,
       CASE WHEN prev = 0 THEN NULL ELSE 100 * (amount / prev - 1) END AS change_pct
FROM (SELECT *, lag(amount) OVER (PARTITION BY product_id, currency_id
                                  ORDER BY observed_at, id) AS prev FROM prices)
WHERE prev IS NOT NULL AND amount <> prev
