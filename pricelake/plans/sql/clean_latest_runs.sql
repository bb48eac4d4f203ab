-- Each feed's latest raw run cleaned into the processed layout.
WITH src AS (
    SELECT * EXCLUDE (rk) FROM (
        SELECT *, dense_rank() OVER (PARTITION BY source_name ORDER BY ingested_at DESC, run_id DESC) AS rk
        FROM raw_records) WHERE rk = 1
)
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
