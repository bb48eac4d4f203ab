-- Current processed rows in the fact schema; the load time is the newest
-- run's instant.
WITH cur AS (
    SELECT * EXCLUDE (rk) FROM (
        SELECT *, dense_rank() OVER (PARTITION BY source_system ORDER BY ingested_at DESC, run_id DESC) AS rk
        FROM processed_prices) WHERE rk = 1
), conf AS (
    SELECT CAST(NULL AS BIGINT) AS observation_id, d.commodity_id,
           (SELECT min(region_id) FROM region_dim WHERE region_code = 'GLOBAL') AS region_id,
           CAST(date_trunc('month', c.price_month) AS DATE) AS price_month,
           CAST(c.price_value AS DECIMAL(14,4)) AS price_value,
           coalesce(c.currency_code, 'INDEX_POINTS') AS currency_code,
           coalesce(c.unit, 'index_points') AS unit,
           c.source_system,
           coalesce(c.source_url, '') AS source_url,
           (SELECT max(strptime(run_id, '%Y%m%d_%H%M%S')) FROM cur) AS ingested_at,
           c.source_record_id
    FROM cur c JOIN commodity_dim d USING (commodity_code)
)
SELECT * FROM conf
