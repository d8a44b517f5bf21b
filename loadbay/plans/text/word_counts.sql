-- The occurrences of each word.
WITH tokens AS (
    SELECT line_id, file_name, unnest(regexp_extract_all(line, '[A-Za-z'']+')) AS word FROM text_lines
)
SELECT word, count(*) AS n FROM tokens GROUP BY word
