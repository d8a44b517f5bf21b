-- Each product's tags and how many products share them.
WITH tags AS (
    SELECT item.asin AS asin, generate_subscripts(item.features, 1) AS place,
        regexp_replace(unnest(item.features), '\A[\t-\r ]+|[\t-\r ]+\z', '', 'g') AS tag
    FROM search_results WHERE item.asin IS NOT NULL
)
SELECT asin, tag, min(place) AS first_place, count(*) OVER (PARTITION BY tag) AS tag_products
FROM tags
WHERE tag <> ''
GROUP BY asin, tag
