-- The stored products merged with each found product's latest listing.
WITH spoilt AS (
    SELECT DISTINCT keywords, search_index FROM search_results WHERE item.l_image IS NULL
),
hits AS (
    SELECT request_id, slice_index, r.*
    FROM search_keywords
    JOIN search_results r USING (keywords, search_index)
    ANTI JOIN spoilt USING (keywords, search_index)
),
fresh AS (
    SELECT item.asin AS product_no, item.title AS name, item.l_image.url AS main_image,
        item.price.amount AS price_amount
    FROM hits
    WHERE item.asin IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY item.asin ORDER BY fetched_at DESC, keywords, search_index, pos) = 1
)
SELECT *, CASE WHEN product_no IN (SELECT product_no FROM stored_products)
    THEN 'updated' ELSE 'inserted' END AS action
FROM fresh
UNION ALL
SELECT product_no, name, main_image, price.amount, 'kept'
FROM stored_products ANTI JOIN fresh USING (product_no)
