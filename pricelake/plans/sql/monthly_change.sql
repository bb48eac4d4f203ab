-- Monthly mean per commodity with the previous present month's mean and the
-- percentage change, both rounded half away from zero in integer units.
WITH units AS (
    SELECT c.commodity_code,
           CAST(date_trunc('month', f.price_month) AS DATE) AS month_ref,
           sum(CAST(f.price_value * 10000 AS HUGEINT)) AS s,
           count(f.price_value) AS n
    FROM price_facts f JOIN commodity_dim c ON c.commodity_id = f.commodity_id
    GROUP BY 1, 2
), avg_units AS (
    SELECT commodity_code, month_ref, sign(s) * ((2 * abs(s) + n) // (2 * n)) AS a FROM units
), lagged AS (
    SELECT *, lag(a) OVER (PARTITION BY commodity_code ORDER BY month_ref) AS p FROM avg_units
)
SELECT commodity_code, month_ref,
       CAST(CAST(a AS DECIMAL(18, 0)) * CAST(0.0001 AS DECIMAL(5, 4)) AS DECIMAL(14, 4)) AS avg_price,
       CAST(CAST(p AS DECIMAL(18, 0)) * CAST(0.0001 AS DECIMAL(5, 4)) AS DECIMAL(14, 4)) AS prev_month_avg_price,
       CASE WHEN p IS NULL OR p = 0 THEN NULL
            ELSE CAST(sign(a - p) * sign(p) * ((20000 * abs(a - p) + abs(p)) // (2 * abs(p))) AS DOUBLE) / 100 END AS mom_pct_change
FROM lagged
ORDER BY commodity_code, month_ref
