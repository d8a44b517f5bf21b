-- Offers more than 20 times above or below the median of their department and currency.
WITH offers AS (
    SELECT DISTINCT search_index, item.price.currency_code AS currency_code, item.asin AS asin,
        TRY_CAST(item.price.amount AS BIGINT) AS cents
    FROM search_results
    WHERE item.asin IS NOT NULL AND item.price.currency_code IS NOT NULL
        AND regexp_full_match(item.price.amount, '[0-9]{1,15}')
),
medians AS (
    SELECT search_index, currency_code, list(cents ORDER BY cents)[(count(*) + 1) // 2] AS median_cents
    FROM offers GROUP BY 1, 2
)
SELECT search_index, currency_code, asin, cents, median_cents,
    CASE WHEN cents > median_cents THEN 'high' ELSE 'low' END AS side
FROM offers JOIN medians USING (search_index, currency_code)
WHERE cents > 20 * median_cents OR cents * 20 < median_cents
