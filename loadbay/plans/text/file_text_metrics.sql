-- The metrics of a word count per file.
WITH tokens AS (
    SELECT line_id, file_name, unnest(regexp_extract_all(line, '[A-Za-z'']+')) AS word FROM text_lines
),
blank_lines AS (
    SELECT * FROM text_lines
    WHERE regexp_full_match(line, '[\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{180E}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')
),
counts AS (
    SELECT file_name, word, count(*) AS n, count(*) OVER (PARTITION BY word) AS n_files
    FROM tokens GROUP BY 1, 2
),
files AS (
    SELECT t.file_name, count(*) AS n_lines, count(b.line_id) AS empty_lines
    FROM text_lines t LEFT JOIN blank_lines b USING (line_id) GROUP BY 1
)
SELECT file_name, n_lines, empty_lines, coalesce(sum(n), 0)::BIGINT AS words,
    coalesce(sum(n * length(word)), 0)::BIGINT AS word_lengths, count(word) AS distinct_words,
    count(*) FILTER (n_files = 1) AS own_words, first(word ORDER BY n DESC, word) AS top_word
FROM files LEFT JOIN counts USING (file_name)
GROUP BY 1, 2, 3
