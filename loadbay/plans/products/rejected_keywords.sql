-- The keyword rows with a spoilt response, and its first bad item.
SELECT request_id, keywords, search_index, slice_index, pos AS first_bad_pos,
    CASE WHEN item IS NULL THEN 'null_item' ELSE 'missing_image' END AS reject_reason
FROM search_keywords JOIN search_results USING (keywords, search_index)
WHERE item.l_image IS NULL
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY pos) = 1
