-- Where every file is after archiving those that were pending at 03:00.
SELECT if(moved, 'archive', 'raw') AS zone,
    if(moved, 'archived/2025-08-01/', '') || path AS location,
    sha256(content) AS checksum
FROM (
    SELECT *, regexp_matches(path, '^(products|orders|order_items)/')
        AND uploaded_at <= TIMESTAMPTZ '2025-08-01 03:00:00Z' AS moved
    FROM landing_files
)
