-- All rows of each feed's latest raw run, repeats included.
WITH src AS (
    SELECT * EXCLUDE (rk) FROM (
        SELECT *, dense_rank() OVER (PARTITION BY source_name ORDER BY ingested_at DESC, run_id DESC) AS rk
        FROM raw_records) WHERE rk = 1
)
SELECT * FROM src
