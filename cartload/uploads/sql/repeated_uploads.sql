-- Each pending file and the first upload with the same bytes.
SELECT *, first_path <> path AS is_repeat
FROM (
    SELECT path, sha256(content) AS checksum,
        first_value(path) OVER (PARTITION BY content ORDER BY uploaded_at, path) AS first_path
    FROM landing_files
    WHERE regexp_matches(path, '^(products|orders|order_items)/')
)
