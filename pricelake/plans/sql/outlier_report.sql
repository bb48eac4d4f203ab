-- The first 200 per-commodity outliers and the total flagged.
WITH cur AS (
    SELECT * EXCLUDE (rk) FROM (
        SELECT *, dense_rank() OVER (PARTITION BY source_system ORDER BY ingested_at DESC, run_id DESC) AS rk
        FROM processed_prices) WHERE rk = 1
), q AS (
    SELECT commodity_code, quantile_cont(price_value, 0.25) AS q1, quantile_cont(price_value, 0.75) AS q3
    FROM cur WHERE price_value IS NOT NULL AND NOT isnan(price_value) GROUP BY commodity_code
), f AS (
    SELECT cur.* FROM cur JOIN q USING (commodity_code)
    WHERE q3 - q1 <> 0 AND (price_value < q1 - 1.5 * (q3 - q1) OR price_value > q3 + 1.5 * (q3 - q1))
), t AS (SELECT count(*) AS total_flagged FROM f)
SELECT commodity_code, region_code, price_month, price_value, currency_code, CAST(total_flagged AS BIGINT) AS total_flagged
FROM (SELECT * FROM f ORDER BY commodity_code, price_month, source_system, source_record_id, price_value LIMIT 200), t
ORDER BY commodity_code, price_month, price_value
