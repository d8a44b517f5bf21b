-- The figures of a full run per slice and department, per slice and in total.
WITH spoilt AS (
    SELECT DISTINCT keywords, search_index FROM search_results WHERE item.l_image IS NULL
),
hits AS (
    SELECT request_id, slice_index, r.*
    FROM search_keywords
    JOIN search_results r USING (keywords, search_index)
    ANTI JOIN spoilt USING (keywords, search_index)
),
requests AS (
    SELECT k.*,
        NOT EXISTS (SELECT 1 FROM search_results r
            WHERE r.keywords = k.keywords AND r.search_index = k.search_index) AS unanswered,
        EXISTS (SELECT 1 FROM spoilt s
            WHERE s.keywords = k.keywords AND s.search_index = k.search_index) AS rejected
    FROM search_keywords k
)
SELECT CASE grouping(k.slice_index, k.search_index)
        WHEN 0 THEN 'department' WHEN 1 THEN 'slice' ELSE 'total' END AS level,
    k.slice_index, k.search_index, count(DISTINCT request_id) AS n_keywords,
    count(DISTINCT request_id) FILTER (unanswered) AS n_unanswered,
    count(DISTINCT request_id) FILTER (rejected) AS n_rejected,
    count(pos) AS n_products, count(DISTINCT item.asin) AS n_distinct_products
FROM requests k LEFT JOIN hits USING (request_id)
GROUP BY ROLLUP (k.slice_index, k.search_index)
