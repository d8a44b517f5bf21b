-- The 20 commonest word pairs of titles per department that no keyword uses.
WITH texts AS (
    SELECT search_index, item.asin AS asin, [lower(w) FOR w IN regexp_extract_all(item.title, '[A-Za-z'']+')] AS words
    FROM search_results WHERE item.asin IS NOT NULL
    UNION ALL
    SELECT search_index, NULL, [lower(w) FOR w IN regexp_extract_all(keywords, '[A-Za-z'']+')] FROM search_keywords
),
pairs AS (
    SELECT search_index, asin, unnest([words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))]) AS phrase
    FROM texts
)
SELECT search_index,
    row_number() OVER (PARTITION BY search_index ORDER BY count(DISTINCT asin) DESC, phrase) AS place,
    phrase, count(DISTINCT asin) AS n_products
FROM pairs
GROUP BY search_index, phrase
HAVING count(asin) = count(*)
QUALIFY place <= 20
