-- Per raw run: rows, unusable prices, unparsable months, unknown commodity
-- names and rows beyond the first among exact repeats.
WITH g AS (
    SELECT source_name, ingested_at, run_id, commodity_name, symbol, price_text, currency,
           ref_period, unit, source_url, collected_at, record_id, count(*) AS c,
           regexp_replace(price_text, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS p,
           upper(regexp_replace(commodity_name, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g')) AS nm
    FROM raw_records
    GROUP BY ALL
)
SELECT source_name, ingested_at, run_id,
       CAST(sum(c) AS BIGINT) AS rows,
       CAST(sum(CASE WHEN p IS NULL
                       OR NOT regexp_full_match(p, '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?')
                       OR TRY_CAST(p AS DOUBLE) < 0 THEN c ELSE 0 END) AS BIGINT) AS bad_price,
       CAST(sum(CASE WHEN coalesce(regexp_full_match(ref_period, '[0-9]{4}-(?:0?[1-9]|1[0-2])'), false)
                     THEN 0 ELSE c END) AS BIGINT) AS bad_month,
       CAST(sum(CASE WHEN nm IN ('FOOD PRICE INDEX', 'MEAT', 'DAIRY', 'CEREALS', 'OILS', 'SUGAR')
                     THEN 0 ELSE c END) AS BIGINT) AS unknown_code,
       CAST(sum(c - 1) AS BIGINT) AS repeated
FROM g
GROUP BY source_name, ingested_at, run_id
