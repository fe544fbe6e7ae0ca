-- Status, currency and amount of each staged price text.
WITH coded AS (
  SELECT id, price_text,
         CASE WHEN lower(substr(price_text, 1, 2)) = 'r$' THEN 'BRL'
              WHEN substr(price_text, 1, 1) = '$' THEN 'USD' END AS code
  FROM staged_prices),
stripped AS (
  SELECT *, regexp_replace(CASE WHEN code = 'BRL' THEN substr(price_text, 3) ELSE substr(price_text, 2) END,
                           '[\s\x{0B}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{85}\x{1c}-\x{1f}]', '', 'g') AS b0
  FROM coded),
grouped AS (
  SELECT *, CASE WHEN code = 'BRL' THEN '\.([0-9]{3})($|[.,])' ELSE ',([0-9]{3})($|[.,])' END AS pat FROM stripped),
g1 AS (SELECT *, regexp_replace(b0, pat, '\1\2', 'g') AS b1 FROM grouped),
g2 AS (SELECT *, regexp_replace(b1, pat, '\1\2', 'g') AS b2 FROM g1),
g3 AS (SELECT *, replace(regexp_replace(b2, pat, '\1\2', 'g'), ',', '.') AS body FROM g2),
classified AS (
  SELECT id, code,
         CASE WHEN price_text = '0' THEN 'no_offer'
              WHEN code IS NULL THEN 'unknown_currency'
              WHEN NOT regexp_full_match(body, '[0-9]+(\.[0-9]+)?') THEN 'bad_amount'
              ELSE 'ok' END AS status, body
  FROM g3)
SELECT id, CASE WHEN status IN ('ok', 'bad_amount') THEN code END AS currency_code,
       CASE WHEN status = 'ok' THEN CAST(body AS DOUBLE) END AS amount, status
FROM classified
