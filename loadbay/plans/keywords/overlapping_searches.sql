-- Pairs of searches with a Jaccard similarity of a half or more, by brute force.
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY keywords, search_index) AS size
    FROM (SELECT DISTINCT keywords, search_index, item.asin AS asin FROM search_results WHERE item.asin IS NOT NULL)
)
SELECT a.keywords AS keywords_a, a.search_index AS search_index_a,
    b.keywords AS keywords_b, b.search_index AS search_index_b,
    count(*) AS n_shared, count(*) / (a.size + b.size - count(*)) AS jaccard
FROM members a JOIN members b USING (asin)
WHERE [a.keywords, a.search_index] < [b.keywords, b.search_index]
GROUP BY 1, 2, 3, 4, a.size, b.size
HAVING 3 * count(*) >= a.size + b.size
