-- Per feed: its latest raw run, the number of runs and the latest run's rows.
WITH runs AS (
    SELECT source_name, ingested_at, run_id, count(*) AS n
    FROM raw_records
    GROUP BY ALL
), ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY source_name ORDER BY ingested_at DESC, run_id DESC) AS rk,
           count(*) OVER (PARTITION BY source_name) AS runs
    FROM runs
)
SELECT source_name, ingested_at, run_id, CAST(runs AS BIGINT) AS runs, CAST(n AS BIGINT) AS rows
FROM ranked
WHERE rk = 1
