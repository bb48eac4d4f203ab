-- The raw layer after a CSV round trip, where an empty string reads back
-- as NULL.
SELECT nullif(commodity_name, '') AS commodity_name, nullif(symbol, '') AS symbol,
       nullif(price_text, '') AS price_text, nullif(currency, '') AS currency,
       nullif(ref_period, '') AS ref_period, nullif(unit, '') AS unit,
       nullif(source_name, '') AS source_name, nullif(source_url, '') AS source_url,
       nullif(collected_at, '') AS collected_at, nullif(record_id, '') AS record_id,
       nullif(ingested_at, '') AS ingested_at, nullif(run_id, '') AS run_id
FROM raw_records
