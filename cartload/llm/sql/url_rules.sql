-- The host and path of each page, and the longest of the rules (host, path, verdict) that fits.
WITH cut AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, cut.host, cut.path,
    arg_max(rules.host || rules.path, length(rules.host || rules.path)) AS rule
FROM cut LEFT JOIN rules
    ON (cut.host = rules.host OR ends_with(cut.host, '.' || rules.host))
    AND starts_with(cut.path, rules.path)
GROUP BY ALL
