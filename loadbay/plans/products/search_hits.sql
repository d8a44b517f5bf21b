-- What each keyword row finds.
SELECT request_id, pos, item.asin AS asin
FROM search_keywords JOIN search_results USING (keywords, search_index)
