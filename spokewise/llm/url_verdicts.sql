-- Every page against every rule; the longest that fits decides.
WITH rules (rule_host, rule_path, rule_verdict) AS (
    VALUES
        ('net', '/', 'block'),
        ('example.net', '/en/', 'allow'),
        ('example.com', '/de/', 'block'),
        ('org', '/fr/', 'allow')
), parsed AS (
    SELECT page_id, url,
        if(contains(url, '://'), url[strpos(url, '://') + 3:], '') AS address,
        split_part(split_part(address, '#', 1), '?', 1) AS location,
        translate(
            split_part(location, '/', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS host,
        location[length(host) + 1:] AS path
    FROM pages
)
SELECT page_id, url, host, path, rule_host || rule_path AS rule,
    coalesce(rule_verdict, 'allow') AS verdict
FROM parsed
LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule_host || rule_path) DESC) = 1
