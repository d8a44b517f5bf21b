-- What each manifest line holds.
WITH entries AS (
    SELECT line_id, line, split_part(line, ',', 1) AS filename,
        CASE WHEN regexp_full_match(split_part(line, ',', 2), '[\t-\r ]*[+-]?[0-9]+[\t-\r ]*')
             THEN TRY_CAST(regexp_extract(split_part(line, ',', 2), '[+-]?[0-9]+') AS BIGINT) END AS label
    FROM manifest_lines
)
SELECT line_id, filename, label,
    CASE WHEN NOT contains(line, ',') THEN 'no_label' WHEN label IS NULL THEN 'bad_label' END AS problem
FROM entries
