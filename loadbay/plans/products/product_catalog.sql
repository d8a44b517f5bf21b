-- One record per product.
WITH listings AS (SELECT item.asin AS asin, * FROM search_results WHERE item.asin IS NOT NULL),
departments AS (
    SELECT asin, search_index AS department
    FROM listings WHERE search_index <> 'All' GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY asin ORDER BY count(DISTINCT keywords) DESC, search_index) = 1
)
SELECT asin,
    first(item.title ORDER BY fetched_at DESC, keywords, search_index, pos)
        FILTER (item.title IS NOT NULL) AS title,
    first(item.l_image.url ORDER BY fetched_at DESC, keywords, search_index, pos)
        FILTER (item.l_image.url IS NOT NULL) AS main_image,
    count(DISTINCT (keywords, search_index)) AS n_searches, department, min(pos) AS best_pos,
    min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM listings LEFT JOIN departments USING (asin)
GROUP BY asin, department
