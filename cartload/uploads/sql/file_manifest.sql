-- Pending files in load order.
SELECT path, split_part(path, '/', 1) AS dataset,
    row_number() OVER (PARTITION BY split_part(path, '/', 1) ORDER BY path) AS load_position,
    octet_length(content) AS size_bytes
FROM landing_files
WHERE regexp_matches(path, '^(products|orders|order_items)/')
