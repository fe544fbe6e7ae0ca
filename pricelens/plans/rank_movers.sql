-- Home sales rank now versus the latest ranked observation at least seven days older.
WITH ranked AS (SELECT * FROM prices
                WHERE currency_id = (SELECT id FROM currencies WHERE code = 'BRL')
                  AND sales_rank IS NOT NULL),
now AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_id
                                                    ORDER BY observed_at DESC, id DESC) rn
                       FROM ranked) WHERE rn = 1),
before AS (SELECT * FROM (
             SELECT r.*, row_number() OVER (PARTITION BY r.product_id
                                            ORDER BY r.observed_at DESC, r.id DESC) rn
             FROM ranked r JOIN now n ON r.product_id = n.product_id
             WHERE r.observed_at <= n.observed_at - INTERVAL 7 DAY) WHERE rn = 1)
SELECT n.product_id, n.sales_rank AS rank_now, b.sales_rank AS rank_before,
       CAST(b.sales_rank AS BIGINT) - n.sales_rank AS rank_change
FROM now n JOIN before b USING (product_id)
