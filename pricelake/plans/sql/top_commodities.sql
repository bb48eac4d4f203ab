-- The five most observed commodities since the first day of the month twelve
-- months before today, with their mean price there.
WITH units AS (
    SELECT c.commodity_code, sum(CAST(f.price_value * 10000 AS HUGEINT)) AS s, count(f.price_value) AS n
    FROM price_facts f JOIN commodity_dim c ON c.commodity_id = f.commodity_id
    WHERE f.price_month >= CAST(date_trunc('month', current_date) - INTERVAL 12 MONTH AS DATE)
    GROUP BY 1
), act AS (
    SELECT commodity_code, CAST(n AS BIGINT) AS obs_count_last_12m,
           CAST(CAST(sign(s) * ((2 * abs(s) + n) // (2 * n)) AS DECIMAL(18, 0)) * CAST(0.0001 AS DECIMAL(5, 4)) AS DECIMAL(14, 4)) AS avg_price_last_12m
    FROM units
)
SELECT * FROM act ORDER BY obs_count_last_12m DESC, avg_price_last_12m DESC, commodity_code LIMIT 5
