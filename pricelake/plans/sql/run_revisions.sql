-- Months whose cleaned price differs between each feed's latest raw run and
-- the run before it.  Within a run the record with the greatest number
-- after the last '_' of its id counts (ties: the greater price).
WITH runs AS (
    SELECT DISTINCT source_name, ingested_at, run_id FROM raw_records
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY source_name ORDER BY ingested_at DESC, run_id DESC) AS rk,
           count(*) OVER (PARTITION BY source_name) AS runs
    FROM runs
), recs AS (
    SELECT r.*, k.rk,
           regexp_replace(r.price_text, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS p,
           upper(regexp_replace(r.commodity_name, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g')) AS nm,
           string_split(r.record_id, '_')[-1] AS tail
    FROM raw_records r JOIN ranked k USING (source_name, ingested_at, run_id)
    WHERE k.runs >= 2 AND k.rk <= 2
      AND regexp_full_match(r.ref_period, '[0-9]{4}-(?:0?[1-9]|1[0-2])')
), clean AS (
    SELECT source_name, rk,
           CASE nm WHEN 'FOOD PRICE INDEX' THEN 'FOOD_PRICE_INDEX'
                   WHEN 'MEAT' THEN 'MEAT' WHEN 'DAIRY' THEN 'DAIRY' WHEN 'CEREALS' THEN 'CEREALS'
                   WHEN 'OILS' THEN 'OILS' WHEN 'SUGAR' THEN 'SUGAR' ELSE 'UNKNOWN' END AS commodity_code,
           make_date(CAST(split_part(ref_period, '-', 1) AS INT), CAST(split_part(ref_period, '-', 2) AS INT), 1) AS price_month,
           CASE WHEN regexp_full_match(p, '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?')
                     AND TRY_CAST(p AS DOUBLE) > 0 THEN TRY_CAST(p AS DOUBLE) ELSE 0.0 END AS price_value,
           CASE WHEN regexp_full_match(tail, '[0-9]{1,18}') THEN CAST(tail AS BIGINT) END AS num
    FROM recs
), picked AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY source_name, rk, commodity_code, price_month
                                     ORDER BY num DESC NULLS LAST, price_value DESC) AS pick
        FROM clean) WHERE pick = 1
), newer AS (SELECT * FROM picked WHERE rk = 1),
   older AS (SELECT * FROM picked WHERE rk = 2)
SELECT coalesce(n.source_name, o.source_name) AS source_name,
       coalesce(n.commodity_code, o.commodity_code) AS commodity_code,
       coalesce(n.price_month, o.price_month) AS price_month,
       CASE WHEN o.price_value IS NULL THEN 'ADDED'
            WHEN n.price_value IS NULL THEN 'REMOVED' ELSE 'REVISED' END AS change_kind,
       o.price_value AS old_price, n.price_value AS new_price
FROM older o FULL OUTER JOIN newer n
  ON o.source_name = n.source_name AND o.commodity_code = n.commodity_code AND o.price_month = n.price_month
WHERE o.price_value IS NULL OR n.price_value IS NULL OR o.price_value <> n.price_value
