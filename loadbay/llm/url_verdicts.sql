WITH rules (verdict, host, path) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
           ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
), located AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, page.host, page.path, rule.host || rule.path AS rule, coalesce(rule.verdict, 'allow') AS verdict
FROM located AS page
LEFT JOIN rules AS rule ON ends_with('.' || page.host, '.' || rule.host) AND starts_with(page.path, rule.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule.host || rule.path) DESC) = 1
