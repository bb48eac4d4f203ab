-- Monthly mean of each series, never across currencies or units, with its
-- change from the previous present month and from twelve months before.
WITH monthly AS (
    SELECT commodity_code, region_code, currency_code, unit, CAST(date_trunc('month', price_month) AS DATE) AS month_ref,
           count(DISTINCT source_system) AS sources,
           sum(CAST(price_value * 10000 AS HUGEINT)) AS s, count(*) AS n
    FROM price_facts JOIN commodity_dim USING (commodity_id) JOIN region_dim USING (region_id)
    GROUP BY ALL
), means AS (
    SELECT * EXCLUDE (s, n), CAST((2 * s + n) // (2 * n) AS BIGINT) AS mean FROM monthly
), compared AS (
    SELECT m.*, lag(m.mean) OVER (PARTITION BY m.commodity_code, m.region_code, m.currency_code, m.unit ORDER BY m.month_ref) AS before,
           y.mean AS year_before
    FROM means m LEFT JOIN means y
      ON y.commodity_code = m.commodity_code AND y.region_code = m.region_code AND y.currency_code = m.currency_code
     AND y.unit = m.unit AND y.month_ref = m.month_ref - INTERVAL 12 MONTH
)
SELECT commodity_code, region_code, currency_code, unit, month_ref, sources,
       CAST(mean / 10000.0 AS DECIMAL(14,4)) AS avg_price,
       CASE WHEN before <> 0 THEN sign(mean - before) * ((20000 * abs(mean - before) + before) // (2 * before)) / 100.0 END AS mom_pct_change,
       CASE WHEN year_before <> 0 THEN sign(mean - year_before) * ((20000 * abs(mean - year_before) + year_before) // (2 * year_before)) / 100.0 END AS yoy_pct_change
FROM compared
