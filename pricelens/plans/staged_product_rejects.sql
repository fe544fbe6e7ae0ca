-- Staged product rows with a NULL ISBN or a text over 2056 characters.
SELECT id, batch_id, reason FROM (
  SELECT id, batch_id,
         CASE WHEN isbn IS NULL THEN 'null_isbn'
              WHEN coalesce(length(title) > 2056, false) OR coalesce(length(product_url) > 2056, false)
                OR coalesce(length(isbn) > 2056, false) OR coalesce(length(authors) > 2056, false)
              THEN 'too_long' END AS reason
  FROM staged_products)
WHERE reason IS NOT NULL
