-- Commodity, proleptic ordinal day of the month and price per current row.
WITH cur AS (
    SELECT * EXCLUDE (rk) FROM (
        SELECT *, dense_rank() OVER (PARTITION BY source_system ORDER BY ingested_at DESC, run_id DESC) AS rk
        FROM processed_prices) WHERE rk = 1
)
SELECT commodity_code, CAST(date_diff('day', DATE '1970-01-01', price_month) + 719163 AS INTEGER) AS ordinal_day,
       price_value
FROM cur
