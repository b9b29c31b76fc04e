WITH rules(verdict, rule_host, rule_path) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
           ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
), located AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), decided AS (
    SELECT page_id, host, path, rule_host || rule_path AS rule, verdict,
           nullif(regexp_extract(
               host,
               '(?:^|[.@])((?:ads-track|adult-x|casino-win|cheap-pills|free-bets|spam-farm)'
               || '\.example\.(?:com|net|org))\.?(?::\d*)?$', 1), '') AS blocked_domain
    FROM located
    LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
)
SELECT page_id, host, path, rule,
       coalesce(verdict, if(blocked_domain IS NULL, 'allow', 'block')) AS verdict, blocked_domain
FROM decided
