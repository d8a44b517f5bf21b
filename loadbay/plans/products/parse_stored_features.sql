-- The elements of the well-formed stored feature lists. Escaped surrogates are not covered.
WITH escapes AS (
    SELECT '\\(?:[\\\x27"nrt]|x[[:xdigit:]]{2}|u[[:xdigit:]]{4}|U00(?:0[[:xdigit:]]|10)[[:xdigit:]]{4})' AS escaped
),
grammar AS (
    SELECT escaped, '(?:None|u?\x27(?:[^\x27\\]|' || escaped || ')*\x27|u?"(?:[^"\\]|' || escaped || ')*")' AS element
    FROM escapes
),
lists AS (
    SELECT product_no, escaped, regexp_extract_all(features, element) AS elements
    FROM stored_products, grammar
    WHERE regexp_full_match(features, '\[(?:' || element || '(?:, ' || element || ')*)?\]')
),
quoted AS (
    SELECT product_no, escaped, generate_subscripts(elements, 1) AS feature_no, unnest(elements) AS element
    FROM lists
)
SELECT product_no, feature_no,
    CASE WHEN element <> 'None' THEN coalesce(array_to_string([
        CASE WHEN p[1] <> '\' THEN p
             WHEN length(p) > 2 THEN chr(('0x' || p[3:])::INTEGER)
             ELSE translate(p[2], 'nrt', chr(10) || chr(13) || chr(9)) END
        FOR p IN regexp_extract_all(regexp_extract(element, '(?s)\Au?.(.*).\z', 1), '[^\\]+|' || escaped)
    ], ''), '') END AS feature
FROM quoted
