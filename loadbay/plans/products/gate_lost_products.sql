-- Sound products that only rejected responses list.
WITH spoilt AS (
    SELECT DISTINCT keywords, search_index FROM search_results WHERE item.l_image IS NULL
),
hits AS (
    SELECT request_id, slice_index, r.*
    FROM search_keywords
    JOIN search_results r USING (keywords, search_index)
    ANTI JOIN spoilt USING (keywords, search_index)
)
SELECT r.item.asin AS asin, count(DISTINCT (keywords, search_index)) AS n_searches, min(pos) AS best_pos,
    min(request_id) AS first_request_id
FROM search_keywords JOIN search_results r USING (keywords, search_index)
WHERE r.item.asin IS NOT NULL AND r.item.l_image IS NOT NULL
    AND r.item.asin NOT IN (SELECT DISTINCT item.asin FROM hits WHERE item.asin IS NOT NULL)
GROUP BY 1
