-- Distinct non-redirect seed URLs with their newest stored page, or found = false.
WITH req AS (
  SELECT DISTINCT url FROM (/*include seed_urls*/) WHERE NOT contains(url, 'picassoRedirect')),
newest AS (
  SELECT url, html, fetched_at FROM (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, html DESC NULLS LAST) AS rn
    FROM fetched_pages WHERE url IN (SELECT url FROM req)) WHERE rn = 1)
SELECT r.url, n.html, n.fetched_at, n.fetched_at IS NOT NULL AS found
FROM req r LEFT JOIN newest n USING (url)
