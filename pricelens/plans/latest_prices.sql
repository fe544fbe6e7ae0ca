-- Newest observation per product and currency (greatest observed_at, then id).
SELECT product_id, currency_id, id, amount, observed_at, sales_rank
FROM (SELECT *, row_number() OVER (PARTITION BY product_id, currency_id
                                   ORDER BY observed_at DESC, id DESC) AS rn
      FROM prices)
WHERE rn = 1
