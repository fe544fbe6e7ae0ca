-- Per day: books with both prices known at day end, plausible ones, and their mean gap.
WITH g AS (/*include daily_gap_history*/)
SELECT day, count(*) AS books,
       count(CASE WHEN home_price < 2.0 * converted_price THEN gap_pct END) AS plausible_books,
       avg(CASE WHEN home_price < 2.0 * converted_price THEN gap_pct END) AS mean_gap_pct
FROM g GROUP BY day
