-- Surviving lines and their files per run and outcome.
SELECT run_date, coalesce(_rejection_reason, 'valid') AS outcome,
    count(*) AS row_count, count(DISTINCT source_file) AS file_count
FROM screened_lines
GROUP BY ALL
