-- Per grain over all raw runs: the values of the last run containing it
-- (ingested_at, run_id as text), then the greatest record number.  Ids are
-- left out: any unique, stable assignment is correct.
WITH c AS (
    SELECT r.*, d.commodity_id,
           regexp_replace(price_text, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS p,
           string_split(record_id, '_')[-1] AS tail
    FROM raw_records r
    JOIN commodity_dim d
      ON d.commodity_code = CASE upper(regexp_replace(r.commodity_name, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g'))
            WHEN 'FOOD PRICE INDEX' THEN 'FOOD_PRICE_INDEX'
            WHEN 'MEAT' THEN 'MEAT' WHEN 'DAIRY' THEN 'DAIRY' WHEN 'CEREALS' THEN 'CEREALS'
            WHEN 'OILS' THEN 'OILS' WHEN 'SUGAR' THEN 'SUGAR' ELSE 'UNKNOWN' END
    WHERE regexp_full_match(ref_period, '[0-9]{4}-(?:0?[1-9]|1[0-2])')
), f AS (
    SELECT commodity_id,
           (SELECT min(region_id) FROM region_dim WHERE region_code = 'GLOBAL') AS region_id,
           make_date(CAST(split_part(ref_period, '-', 1) AS INT), CAST(split_part(ref_period, '-', 2) AS INT), 1) AS price_month,
           CAST(CASE WHEN regexp_full_match(p, '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?')
                     AND TRY_CAST(p AS DOUBLE) > 0 THEN TRY_CAST(p AS DOUBLE) ELSE 0.0 END AS DECIMAL(14,4)) AS price_value,
           coalesce(currency, 'INDEX_POINTS') AS currency_code,
           coalesce(unit, 'index_points') AS unit,
           source_name AS source_system,
           coalesce(source_url, '') AS source_url,
           CAST(CAST(collected_at AS TIMESTAMPTZ) AS TIMESTAMP) AS ingested_at,
           record_id AS source_record_id,
           ingested_at AS run_date, run_id,
           CASE WHEN regexp_full_match(tail, '[0-9]{1,18}') THEN CAST(tail AS BIGINT) END AS num
    FROM c
)
SELECT commodity_id, region_id, price_month, price_value, currency_code, unit, source_system,
       source_url, ingested_at, source_record_id
FROM (
    SELECT *, row_number() OVER (
               PARTITION BY commodity_id, region_id, price_month, source_system
               ORDER BY run_date DESC, run_id DESC, num DESC NULLS LAST, price_value DESC,
                        currency_code DESC, unit DESC, source_url DESC, ingested_at DESC,
                        source_record_id DESC) AS pick
    FROM f)
WHERE pick = 1
