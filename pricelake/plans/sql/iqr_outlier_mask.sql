-- Current prices flagged outside the whole column's 1.5 IQR fences.
WITH cur AS (
    SELECT * EXCLUDE (rk) FROM (
        SELECT *, dense_rank() OVER (PARTITION BY source_system ORDER BY ingested_at DESC, run_id DESC) AS rk
        FROM processed_prices) WHERE rk = 1
), q AS (
    SELECT quantile_cont(price_value, 0.25) AS q1, quantile_cont(price_value, 0.75) AS q3
    FROM cur WHERE price_value IS NOT NULL AND NOT isnan(price_value)
)
SELECT source_system, source_record_id, price_value,
       coalesce(CASE WHEN q3 - q1 <> 0 AND NOT isnan(price_value)
                     THEN price_value < q1 - 1.5 * (q3 - q1) OR price_value > q3 + 1.5 * (q3 - q1) END, false) AS is_outlier
FROM cur, q
