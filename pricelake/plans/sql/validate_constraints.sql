-- Violations per fact constraint in the conformed batch, unknown codes kept
-- with a NULL commodity id.
WITH cur AS (
    SELECT * EXCLUDE (rk) FROM (
        SELECT *, dense_rank() OVER (PARTITION BY source_system ORDER BY ingested_at DESC, run_id DESC) AS rk
        FROM processed_prices) WHERE rk = 1
), b AS (
    SELECT d.commodity_id,
           (SELECT min(region_id) FROM region_dim WHERE region_code = 'GLOBAL') AS region_id,
           CAST(date_trunc('month', c.price_month) AS DATE) AS price_month,
           CAST(c.price_value AS DECIMAL(14,4)) AS price_value,
           coalesce(c.currency_code, 'INDEX_POINTS') AS currency_code,
           coalesce(c.unit, 'index_points') AS unit,
           c.source_system, c.source_record_id
    FROM cur c LEFT JOIN commodity_dim d USING (commodity_code)
), counts AS (
    SELECT 'NOT_NULL' AS rule, count(*) FILTER (WHERE commodity_id IS NULL OR region_id IS NULL
        OR price_month IS NULL OR price_value IS NULL OR currency_code IS NULL OR unit IS NULL
        OR source_system IS NULL OR source_record_id IS NULL) AS v FROM b
    UNION ALL SELECT 'LENGTH', count(*) FILTER (WHERE length(currency_code) > 16 OR length(unit) > 32
        OR length(source_system) > 64 OR length(source_record_id) > 256) FROM b
    UNION ALL SELECT 'FIRST_DAY', count(*) FILTER (WHERE day(price_month) <> 1) FROM b
    UNION ALL SELECT 'NON_NEGATIVE', count(*) FILTER (WHERE price_value < 0) FROM b
    UNION ALL SELECT 'RANGE', count(*) FILTER (WHERE abs(CAST(price_value AS DOUBLE)) >= 1e10) FROM b
    UNION ALL SELECT 'DUPLICATE_GRAIN', coalesce(sum(c - 1), 0) FROM (
        SELECT count(*) AS c FROM b GROUP BY commodity_id, region_id, price_month, source_system)
    UNION ALL SELECT 'ORPHAN_COMMODITY', count(*) FROM b
        WHERE commodity_id IS NOT NULL AND commodity_id NOT IN (SELECT commodity_id FROM commodity_dim)
    UNION ALL SELECT 'ORPHAN_REGION', count(*) FROM b
        WHERE region_id IS NOT NULL AND region_id NOT IN (SELECT region_id FROM region_dim)
)
SELECT rule, CAST(v AS BIGINT) AS violations, v = 0 AS ok FROM counts
