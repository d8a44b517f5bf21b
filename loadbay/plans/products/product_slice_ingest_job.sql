-- The product table after the run of slice 1.
WITH spoilt AS (
    SELECT DISTINCT keywords, search_index FROM search_results WHERE item.l_image IS NULL
),
hits AS (
    SELECT request_id, slice_index, r.*
    FROM search_keywords
    JOIN search_results r USING (keywords, search_index)
    ANTI JOIN spoilt USING (keywords, search_index)
)
SELECT item.asin AS product_no, item.title AS name, item.l_image.url AS main_image,
    item.detail_page_link AS product_url, item.price.amount AS price_amount
FROM hits
WHERE slice_index = 1
