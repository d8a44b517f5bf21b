-- One flattened person per usable id.
WITH ids AS (
    SELECT record_id AS s,
        CASE WHEN regexp_full_match(record_id, '[\t-\r ]*[+-]?[0-9]+[\t-\r ]*')
             THEN TRY_CAST(regexp_extract(record_id, '[+-]?[0-9]+') AS BIGINT) END AS i
    FROM person_ids
)
SELECT 'kind' || s AS kind, 'fullName' || s AS full_name, i * 10 AS age, 'male' AS gender,
    i * 100 AS area_code, i * 100000 AS phone_number,
    'child' || s || '1,child' || s || '2,child' || s || '3' AS children
FROM ids
WHERE i BETWEEN -92233720368547 AND 92233720368547
