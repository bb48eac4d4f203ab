-- The processed layer as stored.
SELECT commodity_code, region_code, price_month, price_value, currency_code, unit, source_system,
       source_url, source_record_id, ingested_at, run_id
FROM processed_prices
