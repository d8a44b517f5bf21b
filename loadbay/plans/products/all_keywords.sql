-- Every keyword row.
SELECT request_id, keywords, search_index, slice_index FROM search_keywords
