-- The whole ETL: each feed's latest raw run cleaned, then upserted into the
-- fact table (last row per grain wins, stored ids kept, new ids above the
-- largest; load time = the newest run's instant).
WITH src AS (
    SELECT * EXCLUDE (rk) FROM (
        SELECT *, dense_rank() OVER (PARTITION BY source_name ORDER BY ingested_at DESC, run_id DESC) AS rk
        FROM raw_records) WHERE rk = 1
), cur AS (
    SELECT CASE upper(regexp_replace(commodity_name, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g'))
            WHEN 'FOOD PRICE INDEX' THEN 'FOOD_PRICE_INDEX'
            WHEN 'MEAT' THEN 'MEAT' WHEN 'DAIRY' THEN 'DAIRY' WHEN 'CEREALS' THEN 'CEREALS'
            WHEN 'OILS' THEN 'OILS' WHEN 'SUGAR' THEN 'SUGAR' ELSE 'UNKNOWN' END AS commodity_code,
       'GLOBAL' AS region_code,
       make_date(CAST(split_part(ref_period, '-', 1) AS INT), CAST(split_part(ref_period, '-', 2) AS INT), 1) AS price_month,
       CASE WHEN regexp_full_match(p, '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?')
                 AND TRY_CAST(p AS DOUBLE) > 0 THEN TRY_CAST(p AS DOUBLE) ELSE 0.0 END AS price_value,
       coalesce(currency, 'INDEX_POINTS') AS currency_code,
       coalesce(unit, 'index_points') AS unit,
       source_name AS source_system,
       coalesce(source_url, '') AS source_url,
       record_id AS source_record_id,
       ingested_at, run_id
FROM (SELECT *, regexp_replace(price_text, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS p FROM src)
WHERE regexp_full_match(ref_period, '[0-9]{4}-(?:0?[1-9]|1[0-2])')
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
), winners AS (
    SELECT * EXCLUDE (num, pick) FROM (
        SELECT *, row_number() OVER (
                   PARTITION BY commodity_id, region_id, price_month, source_system
                   ORDER BY num DESC NULLS LAST, price_value DESC, currency_code DESC, unit DESC,
                            source_url DESC, ingested_at DESC, source_record_id DESC) AS pick
        FROM (SELECT *, CASE WHEN regexp_full_match(string_split(source_record_id, '_')[-1], '[0-9]{1,18}')
                             THEN CAST(string_split(source_record_id, '_')[-1] AS BIGINT) END AS num
              FROM conf)) WHERE pick = 1
), ids AS (
    SELECT w.commodity_id, w.region_id, w.price_month, w.source_system,
           coalesce(f.observation_id,
                    (SELECT max(observation_id) FROM price_facts)
                    + row_number() OVER (PARTITION BY f.observation_id IS NULL
                                         ORDER BY w.commodity_id, w.region_id, w.price_month, w.source_system)) AS observation_id
    FROM winners w
    LEFT JOIN price_facts f USING (commodity_id, region_id, price_month, source_system)
)
SELECT f.* FROM price_facts f
WHERE NOT EXISTS (SELECT 1 FROM winners w
                  WHERE w.commodity_id = f.commodity_id AND w.region_id = f.region_id
                    AND w.price_month = f.price_month AND w.source_system = f.source_system)
UNION ALL
SELECT i.observation_id, w.commodity_id, w.region_id, w.price_month, w.price_value, w.currency_code,
       w.unit, w.source_system, w.source_url, w.ingested_at, w.source_record_id
FROM winners w JOIN ids i USING (commodity_id, region_id, price_month, source_system)
