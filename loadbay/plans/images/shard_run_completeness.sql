-- The shards that are present and missing per packing run.
WITH parts AS (
    SELECT regexp_extract(shard_name, '(?s)\A(.+)-([0-9]{5})-of-([0-9]{5})\.tfrecord\z', ['prefix', 'i', 'n']) AS part
    FROM record_shards
),
runs AS (
    SELECT part.prefix AS prefix, TRY_CAST(part.n AS BIGINT) AS n_declared, list(TRY_CAST(part.i AS BIGINT)) AS present
    FROM parts WHERE part.i < part.n GROUP BY 1, 2
)
SELECT prefix, n_declared, len(present) AS n_present,
    list_min([i FOR i IN range(n_declared) IF NOT list_contains(present, i)]) AS first_missing,
    count(*) OVER (PARTITION BY prefix) > 1 AS mixed
FROM runs
