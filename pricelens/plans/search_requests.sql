-- Foreign book-search URL for each distinct catalogue ISBN.
SELECT isbn, 'https://foreign.example/s?i=stripbooks&rh=p_66%3A' || isbn ||
       '&s=relevanceexprank&Adv-Srch-Books-Submit.x=16&Adv-Srch-Books-Submit.y=15&unfiltered=1&ref=sr_adv_b'
       AS search_url
FROM (SELECT DISTINCT isbn FROM products WHERE isbn IS NOT NULL)
