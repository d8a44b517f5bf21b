-- Nulls, empty texts and distinct values per department and item field.
WITH items AS (SELECT search_index, item FROM search_results WHERE item IS NOT NULL),
cells (search_index, field, value) AS (
    SELECT search_index, 'asin', item.asin FROM items
    UNION ALL SELECT search_index, 'title', item.title FROM items
    UNION ALL SELECT search_index, 'detail_page_link', item.detail_page_link FROM items
    UNION ALL SELECT search_index, 'l_image.url', item.l_image.url FROM items
    UNION ALL SELECT search_index, 'price.amount', item.price.amount FROM items
    UNION ALL SELECT search_index, 'price.currency_code', item.price.currency_code FROM items
    UNION ALL SELECT search_index, 'price.formatted_price', item.price.formatted_price FROM items
    UNION ALL SELECT search_index, 'lowest_price.amount', item.lowest_price.amount FROM items
    UNION ALL SELECT search_index, 'lowest_price.currency_code', item.lowest_price.currency_code FROM items
    UNION ALL SELECT search_index, 'lowest_price.formatted_price', item.lowest_price.formatted_price FROM items
    UNION ALL SELECT search_index, 'highest_price.amount', item.highest_price.amount FROM items
    UNION ALL SELECT search_index, 'highest_price.currency_code', item.highest_price.currency_code FROM items
    UNION ALL SELECT search_index, 'highest_price.formatted_price', item.highest_price.formatted_price FROM items
)
SELECT search_index, field, count(*) AS n_items, count(*) FILTER (value IS NULL) AS n_null,
    count(*) FILTER (value = '') AS n_empty, count(DISTINCT value) AS n_distinct,
    max(length(value)) AS max_length
FROM cells
GROUP BY 1, 2
