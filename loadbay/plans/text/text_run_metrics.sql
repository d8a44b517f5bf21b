-- The metrics of a word count.
WITH tokens AS (
    SELECT line_id, file_name, unnest(regexp_extract_all(line, '[A-Za-z'']+')) AS word FROM text_lines
),
blank_lines AS (
    SELECT * FROM text_lines
    WHERE regexp_full_match(line, '[\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{180E}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')
)
SELECT count(*) AS words, coalesce(sum(length(word)), 0)::BIGINT AS word_lengths,
    (SELECT count(*) FROM blank_lines) AS empty_lines,
    min(length(word)) AS min_length, max(length(word)) AS max_length, avg(length(word)) AS mean_length,
    floor(avg(length(word)))::BIGINT AS reported_mean
FROM tokens
