-- Current rows numbered in series order.
WITH cur AS (
    SELECT * EXCLUDE (rk) FROM (
        SELECT *, dense_rank() OVER (PARTITION BY source_system ORDER BY ingested_at DESC, run_id DESC) AS rk
        FROM processed_prices) WHERE rk = 1
)
SELECT row_number() OVER (ORDER BY commodity_code, price_month, source_system, source_record_id, price_value) AS row_pos,
       commodity_code, price_month, price_value, source_system, source_record_id
FROM cur
