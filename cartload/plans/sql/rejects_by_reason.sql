-- Rejected lines per reason.
SELECT _rejection_reason, count(*) AS row_count
FROM screened_lines
WHERE _rejection_reason IS NOT NULL
GROUP BY _rejection_reason
ORDER BY row_count DESC, _rejection_reason
