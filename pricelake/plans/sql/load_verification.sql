-- Each grain the current processed rows should load (known code, last row
-- by record number, GLOBAL region), checked against the stored fact row.
WITH cur AS (
    SELECT * EXCLUDE (rk) FROM (
        SELECT *, dense_rank() OVER (PARTITION BY source_system ORDER BY ingested_at DESC, run_id DESC) AS rk
        FROM processed_prices) WHERE rk = 1
), known AS (
    SELECT c.*, d.commodity_id,
           CASE WHEN regexp_full_match(string_split(c.source_record_id, '_')[-1], '[0-9]{1,18}')
                THEN CAST(string_split(c.source_record_id, '_')[-1] AS BIGINT) END AS num
    FROM cur c JOIN commodity_dim d USING (commodity_code)
), expected AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY commodity_code, price_month, source_system
                                     ORDER BY num DESC NULLS LAST, price_value DESC) AS pick
        FROM known) WHERE pick = 1
), stored AS (
    SELECT f.commodity_id, f.price_month, f.source_system, f.price_value AS stored
    FROM price_facts f JOIN region_dim r ON r.region_id = f.region_id AND r.region_code = 'GLOBAL'
)
SELECT e.commodity_code, e.price_month, e.source_system,
       CASE WHEN s.stored IS NULL THEN 'MISSING'
            WHEN s.stored <> CAST(e.price_value AS DECIMAL(14,4)) THEN 'DIFFERENT'
            ELSE 'MATCH' END AS status
FROM expected e
LEFT JOIN stored s ON s.commodity_id = e.commodity_id AND s.price_month = e.price_month
                  AND s.source_system = e.source_system
