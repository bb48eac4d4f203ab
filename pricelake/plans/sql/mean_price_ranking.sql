-- Mean current price per commodity, ranked from the highest.
WITH cur AS (
    SELECT * EXCLUDE (rk) FROM (
        SELECT *, dense_rank() OVER (PARTITION BY source_system ORDER BY ingested_at DESC, run_id DESC) AS rk
        FROM processed_prices) WHERE rk = 1
)
SELECT commodity_code, avg(price_value) AS mean_price,
       CAST(row_number() OVER (ORDER BY avg(price_value) DESC NULLS LAST, commodity_code) AS INTEGER) AS rank
FROM cur GROUP BY commodity_code ORDER BY rank
