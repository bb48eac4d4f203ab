-- Monthly mean per commodity next to the previous present month's mean.
WITH units AS (
    SELECT c.commodity_code,
           CAST(date_trunc('month', f.price_month) AS DATE) AS month_ref,
           sum(CAST(f.price_value * 10000 AS HUGEINT)) AS s,
           count(f.price_value) AS n
    FROM price_facts f JOIN commodity_dim c ON c.commodity_id = f.commodity_id
    GROUP BY 1, 2
), avg_units AS (
    SELECT commodity_code, month_ref, sign(s) * ((2 * abs(s) + n) // (2 * n)) AS a FROM units
)
SELECT commodity_code, month_ref,
       CAST(CAST(a AS DECIMAL(18, 0)) * CAST(0.0001 AS DECIMAL(5, 4)) AS DECIMAL(14, 4)) AS avg_price,
       CAST(CAST(lag(a) OVER (PARTITION BY commodity_code ORDER BY month_ref) AS DECIMAL(18, 0))
            * CAST(0.0001 AS DECIMAL(5, 4)) AS DECIMAL(14, 4)) AS prev_month_avg_price
FROM avg_units
ORDER BY commodity_code, month_ref
