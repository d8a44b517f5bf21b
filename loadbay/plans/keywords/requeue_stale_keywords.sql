-- The searches that are unanswered, rejected or more than 14 days old.
WITH searches AS (
    SELECT keywords, search_index, first(slice_index ORDER BY request_id) AS slice_index,
        CASE WHEN count(pos) = 0 THEN 'unanswered'
             WHEN bool_or(item.l_image IS NULL) THEN 'rejected'
             WHEN max(fetched_at) + INTERVAL 336 HOURS < (SELECT max(fetched_at) FROM search_results)
             THEN 'stale' END AS reason,
        max(fetched_at) AS last_fetched_at
    FROM search_keywords LEFT JOIN search_results USING (keywords, search_index)
    WHERE keywords IS NOT NULL AND search_index IS NOT NULL
    GROUP BY 1, 2
)
SELECT * FROM searches WHERE reason IS NOT NULL
