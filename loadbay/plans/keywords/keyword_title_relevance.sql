-- How many of each search's titles hold all or some words of its phrase.
WITH matches AS (
    SELECT DISTINCT keywords, search_index, pos, item IS NOT NULL AS has_item,
        len(list_distinct(wanted)) AS n_wanted, len(list_intersect(wanted, present)) AS n_found
    FROM (
        SELECT *, [lower(w) FOR w IN regexp_extract_all(keywords, '[A-Za-z'']+')] AS wanted,
            [lower(w) FOR w IN regexp_extract_all(item.title, '[A-Za-z'']+')] AS present
        FROM search_results
    )
)
SELECT keywords, search_index, count(*) FILTER (has_item) AS n_items,
    count(*) FILTER (n_found > 0 AND n_found = n_wanted) AS n_full,
    count(*) FILTER (n_found > 0 AND n_found < n_wanted) AS n_partial,
    min(pos) FILTER (n_found > 0 AND n_found = n_wanted) AS first_full_pos,
    n_full / nullif(n_items, 0) AS full_share
FROM matches
GROUP BY 1, 2
