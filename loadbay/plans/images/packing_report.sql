-- Lines, records and bytes per label.
WITH entries AS (
    SELECT line_id, line, split_part(line, ',', 1) AS filename,
        CASE WHEN regexp_full_match(split_part(line, ',', 2), '[\t-\r ]*[+-]?[0-9]+[\t-\r ]*')
             THEN TRY_CAST(regexp_extract(split_part(line, ',', 2), '[+-]?[0-9]+') AS BIGINT) END AS label
    FROM manifest_lines
)
SELECT label, count(*) AS n_lines, count(content) AS n_records, count(DISTINCT f.filename) AS n_files,
    coalesce(sum(octet_length(content)), 0)::BIGINT AS total_bytes, max(octet_length(content)) AS max_bytes
FROM entries e LEFT JOIN image_files f ON f.filename = CASE WHEN label IS NOT NULL THEN e.filename END
GROUP BY label
