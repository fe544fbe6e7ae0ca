-- Seed lines stripped of surrounding white space, without blank and '#' lines.
SELECT url FROM (
  SELECT regexp_replace(value, '^[ \t\r\n\f\x{0B}\x{a0}]+|[ \t\r\n\f\x{0B}\x{a0}]+$', '', 'g') AS url
  FROM seed_lines)
WHERE url <> '' AND NOT starts_with(url, '#')
