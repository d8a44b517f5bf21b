-- The product table after a full run.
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
    item.detail_page_link AS product_url,
    CASE WHEN item.features IS NOT NULL THEN '[' || coalesce(array_to_string([
        CASE WHEN f IS NULL THEN 'None'
             WHEN contains(f, chr(39)) AND NOT contains(f, '"') THEN '"' || f || '"'
             ELSE chr(39) || replace(f, chr(39), '\' || chr(39)) || chr(39) END
        FOR f IN [
            replace(replace(replace(replace(g, '\', '\\'), chr(10), '\n'), chr(13), '\r'), chr(9), '\t')
            FOR g IN item.features]], ', '), '') || ']' END AS features,
    item.price.amount AS price_amount, item.price.currency_code AS price_currency,
    item.lowest_price.amount AS lowest_amount, item.highest_price.amount AS highest_amount,
    'https://www.amazon.com' AS host_url, 'amazon' AS host_name, 'aaa' AS host_code,
    'bbb' AS host_group, 'version_xxx' AS version_id, 'us' AS nation
FROM hits
