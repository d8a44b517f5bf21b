-- Feature sets of at least 1% of the products, grown one feature at a time.
WITH RECURSIVE holdings AS (
    SELECT DISTINCT * FROM (SELECT item.asin AS asin, unnest(item.features) AS feature FROM search_results)
    WHERE asin IS NOT NULL AND feature <> ''
),
population AS (SELECT count(DISTINCT asin) AS n FROM holdings),
subsets (asin, features, n_products) AS (
    SELECT asin, [feature], count(*) OVER (PARTITION BY feature) FROM holdings
    UNION ALL
    SELECT asin, list_append(features, feature), count(*) OVER (PARTITION BY features, feature)
    FROM subsets JOIN holdings USING (asin)
    WHERE feature > features[-1] AND n_products >= 2 AND 100 * n_products >= (SELECT n FROM population)
)
SELECT array_to_string(features, ' | ') AS feature_set, len(features) AS set_size, n_products,
    n_products / (SELECT n FROM population) AS support
FROM subsets
WHERE len(features) >= 2 AND n_products >= 2 AND 100 * n_products >= (SELECT n FROM population)
GROUP BY features, n_products
