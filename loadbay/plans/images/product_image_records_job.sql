-- One record per downloaded picture and department.
WITH spoilt AS (
    SELECT DISTINCT keywords, search_index FROM search_results WHERE item.l_image IS NULL
),
hits AS (
    SELECT request_id, slice_index, r.*
    FROM search_keywords
    JOIN search_results r USING (keywords, search_index)
    ANTI JOIN spoilt USING (keywords, search_index)
),
pictures AS (
    SELECT DISTINCT f.filename, search_index, content
    FROM hits JOIN image_files f ON item.l_image.url = 'https://img.example.com/' || f.filename
    WHERE search_index <> 'All'
)
SELECT dense_rank() OVER (ORDER BY search_index) - 1 AS label, search_index,
    octet_length(content) AS n_bytes, md5(content) AS image_md5
FROM pictures
