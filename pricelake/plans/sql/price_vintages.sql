-- Versions of each price in run order: the first, then each that differs from
-- the last earlier run containing the month.
WITH recs AS (
    SELECT *, regexp_replace(price_text, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS p,
           upper(regexp_replace(commodity_name, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g')) AS nm,
           string_split(record_id, '_')[-1] AS tail
    FROM raw_records WHERE regexp_full_match(ref_period, '[0-9]{4}-(?:0?[1-9]|1[0-2])')
), clean AS (
    SELECT source_name, ingested_at, run_id,
           CASE WHEN nm = 'FOOD PRICE INDEX' THEN 'FOOD_PRICE_INDEX'
                WHEN nm IN ('MEAT', 'DAIRY', 'CEREALS', 'OILS', 'SUGAR') THEN nm ELSE 'UNKNOWN' END AS commodity_code,
           make_date(CAST(split_part(ref_period, '-', 1) AS INT), CAST(split_part(ref_period, '-', 2) AS INT), 1) AS price_month,
           CASE WHEN regexp_full_match(p, '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?')
                     AND TRY_CAST(p AS DOUBLE) > 0 THEN TRY_CAST(p AS DOUBLE) ELSE 0.0 END AS price_value,
           CASE WHEN regexp_full_match(tail, '[0-9]{1,38}') THEN CAST(tail AS HUGEINT) END AS num
    FROM recs
), picked AS (
    SELECT * FROM clean
    QUALIFY row_number() OVER (PARTITION BY source_name, ingested_at, run_id, commodity_code, price_month
                               ORDER BY num DESC NULLS LAST, price_value DESC) = 1
), changes AS (
    SELECT * FROM picked WHERE commodity_code <> 'UNKNOWN'
    WINDOW w AS (PARTITION BY source_name, commodity_code, price_month ORDER BY ingested_at, run_id)
    QUALIFY lag(price_value) OVER w IS DISTINCT FROM price_value
)
SELECT source_name, commodity_code, price_month, CAST(row_number() OVER w AS INT) AS version, price_value,
       ingested_at AS from_ingested_at, run_id AS from_run_id,
       lead(ingested_at) OVER w AS to_ingested_at, lead(run_id) OVER w AS to_run_id
FROM changes
WINDOW w AS (PARTITION BY source_name, commodity_code, price_month ORDER BY ingested_at, run_id)
