-- The six statistics per commodity; one value gives a NULL deviation.
WITH cur AS (
    SELECT * EXCLUDE (rk) FROM (
        SELECT *, dense_rank() OVER (PARTITION BY source_system ORDER BY ingested_at DESC, run_id DESC) AS rk
        FROM processed_prices) WHERE rk = 1
)
SELECT commodity_code, CAST(count(price_value) AS BIGINT) AS count, avg(price_value) AS mean,
       quantile_cont(price_value, 0.5) AS median, stddev_samp(price_value) AS std,
       min(price_value) AS min, max(price_value) AS max
FROM cur GROUP BY commodity_code ORDER BY commodity_code
