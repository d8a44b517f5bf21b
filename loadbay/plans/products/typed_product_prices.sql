-- The priced listings with their amounts as integers.
SELECT keywords, search_index, pos, item.asin AS asin,
    CASE WHEN regexp_full_match(item.price.amount, '[\t-\r ]*[+-]?[0-9]+[\t-\r ]*')
         THEN TRY_CAST(regexp_extract(item.price.amount, '[+-]?[0-9]+') AS BIGINT) END AS price_cents,
    CASE WHEN regexp_full_match(item.lowest_price.amount, '[\t-\r ]*[+-]?[0-9]+[\t-\r ]*')
         THEN TRY_CAST(regexp_extract(item.lowest_price.amount, '[+-]?[0-9]+') AS BIGINT) END AS lowest_cents,
    CASE WHEN regexp_full_match(item.highest_price.amount, '[\t-\r ]*[+-]?[0-9]+[\t-\r ]*')
         THEN TRY_CAST(regexp_extract(item.highest_price.amount, '[+-]?[0-9]+') AS BIGINT) END AS highest_cents,
    coalesce(item.price.currency_code, item.lowest_price.currency_code,
        item.highest_price.currency_code) AS currency_code,
    (item.price IS NOT NULL AND price_cents IS NULL)::BIGINT
        + (item.lowest_price IS NOT NULL AND lowest_cents IS NULL)::BIGINT
        + (item.highest_price IS NOT NULL AND highest_cents IS NULL)::BIGINT AS bad_amounts
FROM search_results
WHERE item.price IS NOT NULL OR item.lowest_price IS NOT NULL
