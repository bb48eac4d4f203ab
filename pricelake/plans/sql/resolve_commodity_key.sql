-- Current processed rows whose code is in the commodity dimension, with its id.
WITH cur AS (
    SELECT * EXCLUDE (rk) FROM (
        SELECT *, dense_rank() OVER (PARTITION BY source_system ORDER BY ingested_at DESC, run_id DESC) AS rk
        FROM processed_prices) WHERE rk = 1
)
SELECT d.commodity_id, c.commodity_code, c.price_month, c.price_value, c.source_system, c.source_record_id
FROM cur c JOIN commodity_dim d USING (commodity_code)
