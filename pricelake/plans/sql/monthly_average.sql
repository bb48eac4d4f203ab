-- Mean fact price per commodity code and month, rounded once half away from
-- zero to four decimals, computed in integer units of 0.0001.
WITH units AS (
    SELECT c.commodity_code,
           CAST(date_trunc('month', f.price_month) AS DATE) AS month_ref,
           sum(CAST(f.price_value * 10000 AS HUGEINT)) AS s,
           count(f.price_value) AS n
    FROM price_facts f JOIN commodity_dim c ON c.commodity_id = f.commodity_id
    GROUP BY 1, 2
)
SELECT commodity_code, month_ref,
       CAST(CAST(sign(s) * ((2 * abs(s) + n) // (2 * n)) AS DECIMAL(18, 0)) * CAST(0.0001 AS DECIMAL(5, 4)) AS DECIMAL(14, 4)) AS avg_price
FROM units
ORDER BY commodity_code, month_ref
