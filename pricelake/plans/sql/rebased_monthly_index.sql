-- Monthly mean per commodity (integer units of 0.0001, rounded half away
-- from zero) and the same mean as an index whose mean over 2014-2016 is
-- 100, rounded once to two decimals.
WITH units AS (
    SELECT c.commodity_code,
           CAST(date_trunc('month', f.price_month) AS DATE) AS month_ref,
           sum(CAST(f.price_value * 10000 AS HUGEINT)) AS s,
           count(f.price_value) AS n
    FROM price_facts f JOIN commodity_dim c ON c.commodity_id = f.commodity_id
    GROUP BY 1, 2
), monthly AS (
    SELECT commodity_code, month_ref, (2 * s + n) // (2 * n) AS a FROM units
), base AS (
    SELECT commodity_code, sum(a) AS bs, count(*) AS bn
    FROM monthly WHERE year(month_ref) BETWEEN 2014 AND 2016
    GROUP BY 1
)
SELECT m.commodity_code, m.month_ref, CAST(m.a AS DOUBLE) / 10000 AS avg_price,
       CASE WHEN b.bs > 0
            THEN CAST((2 * m.a * 10000 * b.bn + b.bs) // (2 * b.bs) AS DOUBLE) / 100 END AS index_value
FROM monthly m LEFT JOIN base b USING (commodity_code)
