-- Keyword rows that repeat an earlier one apart from case and spacing.
WITH phrases AS (
    SELECT request_id, search_index, trim(regexp_replace(
        translate(keywords, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[\t-\r ]+', ' ', 'g'), ' ') AS phrase
    FROM search_keywords
)
SELECT request_id, phrase, search_index, min(request_id) OVER same AS keep_request_id,
    count(*) OVER same AS group_size
FROM phrases
WHERE phrase <> '' AND search_index IS NOT NULL
WINDOW same AS (PARTITION BY phrase, search_index)
QUALIFY request_id > keep_request_id
