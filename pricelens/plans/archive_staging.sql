-- Staged price rows of batches a price loader has completed.
SELECT * FROM staged_prices s
WHERE EXISTS (SELECT 1 FROM load_log l WHERE l.batch_id = s.batch_id AND l.complete
                AND l.loader IN ('load_prices', 'load_prices_for_country'))
