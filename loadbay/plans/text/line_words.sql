-- Every word with its line.
SELECT line_id, unnest(regexp_extract_all(line, '[A-Za-z'']+')) AS word FROM text_lines
