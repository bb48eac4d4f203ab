-- The raw layer as stored.
SELECT commodity_name, symbol, price_text, currency, ref_period, unit, source_name, source_url,
       collected_at, record_id, ingested_at, run_id
FROM raw_records
