-- Count, mean, median, sample deviation (0.0 for one value), min and max.
WITH cur AS (
    SELECT * EXCLUDE (rk) FROM (
        SELECT *, dense_rank() OVER (PARTITION BY source_system ORDER BY ingested_at DESC, run_id DESC) AS rk
        FROM processed_prices) WHERE rk = 1
)
SELECT CAST(count(price_value) AS BIGINT) AS count, avg(price_value) AS mean,
       quantile_cont(price_value, 0.5) AS median,
       CASE WHEN count(price_value) = 1 THEN 0.0 ELSE stddev_samp(price_value) END AS std,
       min(price_value) AS min, max(price_value) AS max
FROM cur
