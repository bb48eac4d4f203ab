-- Every current processed row with the id of the GLOBAL region.
WITH cur AS (
    SELECT * EXCLUDE (rk) FROM (
        SELECT *, dense_rank() OVER (PARTITION BY source_system ORDER BY ingested_at DESC, run_id DESC) AS rk
        FROM processed_prices) WHERE rk = 1
)
SELECT (SELECT min(region_id) FROM region_dim WHERE region_code = 'GLOBAL') AS region_id,
       region_code, commodity_code, price_month, source_system, source_record_id
FROM cur
