-- The pending product and order files, all loaded on 2025-08-01.
SELECT DATE '2025-08-01' AS run_date, path, octet_length(content) AS size_bytes
FROM landing_files
WHERE regexp_matches(path, '^(products|orders)/')
