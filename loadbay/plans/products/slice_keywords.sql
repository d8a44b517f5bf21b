-- The keyword rows of slice 1.
SELECT request_id, keywords, search_index, slice_index FROM search_keywords WHERE slice_index = 1
