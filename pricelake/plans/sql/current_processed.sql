-- Processed rows of each source system's latest run, repeats kept.
WITH cur AS (
    SELECT * EXCLUDE (rk) FROM (
        SELECT *, dense_rank() OVER (PARTITION BY source_system ORDER BY ingested_at DESC, run_id DESC) AS rk
        FROM processed_prices) WHERE rk = 1
)
SELECT commodity_code, region_code, price_month, price_value, currency_code, unit, source_system,
       source_url, source_record_id, ingested_at, run_id
FROM cur
