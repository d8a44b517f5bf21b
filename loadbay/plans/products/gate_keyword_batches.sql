-- The verdict on each keyword row's response.
SELECT request_id, count(pos) AS n_items,
    min(pos) FILTER (item.l_image IS NULL) AS first_bad_pos,
    arg_min(CASE WHEN item IS NULL THEN 'null_item' ELSE 'missing_image' END, pos)
        FILTER (item.l_image IS NULL) AS reject_reason,
    CASE WHEN first_bad_pos IS NULL THEN n_items ELSE 0 END AS n_products
FROM search_keywords LEFT JOIN search_results USING (keywords, search_index)
GROUP BY request_id
