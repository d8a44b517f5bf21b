-- Ten PageRank iterations over searches and products, scaled by the number of nodes.
WITH RECURSIVE pairs AS (
    SELECT DISTINCT [keywords, search_index] AS search, [item.asin] AS product
    FROM search_results WHERE item.asin IS NOT NULL
),
edges (a, b) AS (SELECT search, product FROM pairs UNION ALL SELECT product, search FROM pairs),
scores (iteration, node, degree, score) AS (
    SELECT 0, a, count(*), 1::DOUBLE FROM edges GROUP BY a
    UNION ALL
    SELECT iteration + 1, b, count(*), 0.15 + 0.85 * sum(score / degree)
    FROM scores JOIN edges ON a = node WHERE iteration < 10 GROUP BY iteration, b
)
SELECT node[1] AS asin, degree AS n_searches, score FROM scores WHERE iteration = 10 AND len(node) = 1
