-- The smallest product that each product reaches through shared pictures and titles.
WITH RECURSIVE listings AS (SELECT item.asin AS asin, * FROM search_results WHERE item.asin IS NOT NULL),
traits AS (
    SELECT asin, 'title' AS kind, item.title AS value FROM listings WHERE item.title <> ''
    UNION SELECT asin, 'url', item.l_image.url FROM listings WHERE item.l_image.url <> ''
),
spokes AS (SELECT asin, min(asin) OVER (PARTITION BY kind, value) AS hub FROM traits),
links (a, b) AS (SELECT asin, hub FROM spokes UNION SELECT hub, asin FROM spokes),
reach (origin, asin) AS (
    SELECT asin, asin FROM listings
    UNION SELECT origin, b FROM reach JOIN links ON a = asin WHERE b > origin
)
SELECT asin, min(origin) AS group_asin, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reach
GROUP BY asin
