-- URLs holding at least 0.5% of all staged offers, with their counts.
SELECT url, CAST(count(*) AS DOUBLE) AS approx_count FROM staged_prices GROUP BY url
HAVING count(*) >= 0.005 * (SELECT count(*) FROM staged_prices)
