-- The members and JSON types in the feed's top two levels.
WITH objects AS (
    SELECT line_id, TRY_CAST(payload AS JSON) AS doc FROM person_feed
    WHERE json_type(TRY_CAST(payload AS JSON)) = 'OBJECT'
),
outer_members AS (SELECT line_id, m.key, m.value, m.type FROM objects, json_each(doc) m),
inner_members AS (
    SELECT line_id, o.key AS parent, o.type AS parent_type, m.key, m.value, m.type
    FROM outer_members o, json_each(o.value) m WHERE o.type IN ('OBJECT', 'ARRAY')
),
paths AS (
    SELECT line_id, key AS path, type FROM outer_members
    UNION ALL SELECT line_id, parent || '.' || key, type FROM inner_members WHERE parent_type = 'OBJECT'
)
SELECT path,
    CASE WHEN type = 'VARCHAR' THEN 'string'
         WHEN type IN ('NULL', 'BOOLEAN', 'ARRAY', 'OBJECT') THEN lower(type) ELSE 'number' END AS json_type,
    count(DISTINCT line_id) AS n_lines, min(line_id) AS first_line_id,
    path IN ('kind', 'fullName', 'age', 'gender', 'phoneNumber', 'phoneNumber.areaCode',
        'phoneNumber.number', 'children') AS declared
FROM paths
GROUP BY 1, 2
