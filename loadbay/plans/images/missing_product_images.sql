-- The product pictures that have no file or an empty one.
WITH spoilt AS (
    SELECT DISTINCT keywords, search_index FROM search_results WHERE item.l_image IS NULL
),
hits AS (
    SELECT request_id, slice_index, r.*
    FROM search_keywords
    JOIN search_results r USING (keywords, search_index)
    ANTI JOIN spoilt USING (keywords, search_index)
)
SELECT item.l_image.url AS url, CASE WHEN content IS NULL THEN 'absent' ELSE 'empty_file' END AS reason,
    count(DISTINCT item.asin) AS n_products
FROM hits LEFT JOIN image_files f ON item.l_image.url = 'https://img.example.com/' || f.filename
WHERE item.l_image.url <> '' AND coalesce(octet_length(content), 0) = 0
GROUP BY 1, 2
