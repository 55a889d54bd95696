-- Each file's rows beside those of the run before.
WITH sizes AS (SELECT *, count(*) AS size FROM raw_files GROUP BY ALL),
runs AS (
    SELECT *, lag(run_date) OVER (PARTITION BY dataset ORDER BY run_date) AS previous_run
    FROM (SELECT DISTINCT dataset, run_date FROM raw_files)
),
compared AS (
    SELECT r.dataset, r.run_date, s.source_file,
        sum(if(s.run_date = r.run_date, size, 0))::BIGINT AS row_count,
        sum((s.run_date = r.previous_run)::INT * size)::BIGINT AS previous_rows
    FROM runs r JOIN sizes s ON s.dataset = r.dataset AND s.run_date IN (r.run_date, r.previous_run)
    GROUP BY ALL
)
SELECT *, coalesce(2 * row_count < previous_rows, false) AS alert FROM compared
