-- Occurrences and distinct words per word length.
WITH tokens AS (
    SELECT line_id, file_name, unnest(regexp_extract_all(line, '[A-Za-z'']+')) AS word FROM text_lines
)
SELECT length(word) AS word_length, count(*) AS occurrences, count(DISTINCT word) AS distinct_words,
    sum(count(*)) OVER (ORDER BY length(word)) / sum(count(*)) OVER () AS cumulative_share
FROM tokens
GROUP BY length(word)
