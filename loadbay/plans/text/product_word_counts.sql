-- Words in the titles and features of the ingested products, per department.
WITH spoilt AS (
    SELECT DISTINCT keywords, search_index FROM search_results WHERE item.l_image IS NULL
),
hits AS (
    SELECT request_id, slice_index, r.*
    FROM search_keywords
    JOIN search_results r USING (keywords, search_index)
    ANTI JOIN spoilt USING (keywords, search_index)
),
texts AS (
    SELECT search_index, item.asin AS asin, true AS is_title, item.title AS text FROM hits
    UNION ALL SELECT search_index, item.asin, false, unnest(item.features) FROM hits
),
tokens AS (SELECT *, unnest(regexp_extract_all(text, '[A-Za-z'']+')) AS word FROM texts)
SELECT search_index, word, count(*) FILTER (is_title) AS in_titles,
    count(*) FILTER (NOT is_title) AS in_features, count(DISTINCT asin) AS n_products
FROM tokens
GROUP BY 1, 2
