-- The state of every name in the manifest or the image folder.
WITH entries AS (
    SELECT line_id, line, split_part(line, ',', 1) AS filename,
        CASE WHEN regexp_full_match(split_part(line, ',', 2), '[\t-\r ]*[+-]?[0-9]+[\t-\r ]*')
             THEN TRY_CAST(regexp_extract(split_part(line, ',', 2), '[+-]?[0-9]+') AS BIGINT) END AS label
    FROM manifest_lines
)
SELECT filename, count(label) AS n_lines, count(DISTINCT label) AS n_labels,
    max(octet_length(content)) AS n_bytes,
    CASE WHEN n_bytes IS NULL THEN 'missing' WHEN n_lines = 0 THEN 'unlisted'
         WHEN n_labels > 1 THEN 'conflict' WHEN n_bytes = 0 THEN 'empty' ELSE 'ok' END AS status
FROM (SELECT * FROM entries WHERE label IS NOT NULL) FULL JOIN image_files USING (filename)
GROUP BY 1
