-- Row count, first and last month of the default slice.
WITH cur AS (
    SELECT * EXCLUDE (rk) FROM (
        SELECT *, dense_rank() OVER (PARTITION BY source_system ORDER BY ingested_at DESC, run_id DESC) AS rk
        FROM processed_prices) WHERE rk = 1
)
SELECT CAST(count(*) AS BIGINT) AS row_count, strftime(min(price_month), '%Y-%m') AS first_month,
       strftime(max(price_month), '%Y-%m') AS last_month
FROM cur
