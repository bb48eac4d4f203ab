-- Quartiles, whisker ends and points beyond the whiskers per commodity.
WITH cur AS (
    SELECT * EXCLUDE (rk) FROM (
        SELECT *, dense_rank() OVER (PARTITION BY source_system ORDER BY ingested_at DESC, run_id DESC) AS rk
        FROM processed_prices) WHERE rk = 1
), v AS (
    SELECT commodity_code, price_value AS v FROM cur WHERE price_value IS NOT NULL AND NOT isnan(price_value)
), q AS (
    SELECT commodity_code, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
           quantile_cont(v, 0.75) AS q3
    FROM v GROUP BY commodity_code
)
SELECT commodity_code, q1, median, q3,
       least(min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)), q1) AS lower_whisker,
       greatest(max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)), q3) AS upper_whisker,
       CAST(count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS BIGINT) AS n_beyond
FROM v JOIN q USING (commodity_code)
GROUP BY commodity_code, q1, median, q3
ORDER BY commodity_code
