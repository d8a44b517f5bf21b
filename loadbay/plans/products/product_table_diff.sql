-- How a full run would change each product.
WITH spoilt AS (
    SELECT DISTINCT keywords, search_index FROM search_results WHERE item.l_image IS NULL
),
hits AS (
    SELECT request_id, slice_index, r.*
    FROM search_keywords
    JOIN search_results r USING (keywords, search_index)
    ANTI JOIN spoilt USING (keywords, search_index)
),
before AS (
    SELECT product_no, count(*) AS n, list_sort(list(DISTINCT to_json([name, main_image, price.amount])::VARCHAR)) AS versions
    FROM stored_products WHERE product_no IS NOT NULL GROUP BY 1
),
after AS (
    SELECT item.asin AS product_no, count(*) AS n,
        list_sort(list(DISTINCT to_json([item.title, item.l_image.url, item.price.amount])::VARCHAR)) AS versions
    FROM hits WHERE item.asin IS NOT NULL GROUP BY 1
)
SELECT product_no,
    CASE WHEN before.n IS NULL THEN 'added' WHEN after.n IS NULL THEN 'dropped'
         WHEN before.versions = after.versions THEN 'same' ELSE 'changed' END AS change,
    coalesce(before.n, 0) AS old_rows, coalesce(after.n, 0) AS new_rows
FROM before FULL JOIN after USING (product_no)
