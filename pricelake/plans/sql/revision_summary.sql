-- Prices that a run changed against its feed's run just before, by feed and
-- month of the later run.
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
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY source_name ORDER BY ingested_at, run_id) AS n
    FROM (SELECT DISTINCT source_name, ingested_at, run_id FROM raw_records)
), numbered AS (
    SELECT * FROM picked JOIN runs USING (source_name, ingested_at, run_id)
)
SELECT new.source_name, new.ingested_at[1:7] AS revision_month, count(DISTINCT new.n) AS revising_runs,
       count(*) AS revised_months, avg(abs(new.price_value - old.price_value)) AS mean_abs_change
FROM numbered new JOIN numbered old
  ON old.source_name = new.source_name AND old.commodity_code = new.commodity_code
 AND old.price_month = new.price_month AND old.n = new.n - 1
WHERE new.price_value <> old.price_value
GROUP BY ALL
