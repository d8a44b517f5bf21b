WITH calls AS (
    SELECT replied_at, status,
           count(*) OVER (ORDER BY epoch_us(replied_at) RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW) AS load,
           epoch_us(replied_at) < lag(epoch_us(replied_at) + retry_after::HUGEINT * 1000000)
               OVER (PARTITION BY keywords, search_index, page ORDER BY reply_id) AS early
    FROM search_pages
)
SELECT date_trunc('hour', replied_at) AS hour_start, count(*) AS n_calls,
       count(*) FILTER (status = 429) AS n_throttled, count(*) FILTER (status NOT IN (200, 429)) AS n_errors,
       count(*) FILTER (early) AS n_early, max(load) AS peak_calls
FROM calls
GROUP BY 1
