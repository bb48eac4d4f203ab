-- Monthly prices and the same without the swing that returns every year.
WITH monthly AS (
    SELECT commodity_code, region_code, currency_code, unit, CAST(date_trunc('month', price_month) AS DATE) AS month_ref,
           CAST(sum(CAST(price_value * 10000 AS HUGEINT)) AS DOUBLE) / (count(*) * 10000) AS price
    FROM price_facts JOIN commodity_dim USING (commodity_id) JOIN region_dim USING (region_id)
    WHERE price_value > 0 GROUP BY ALL
), trends AS (
    SELECT m.commodity_code, m.region_code, m.currency_code, m.unit, m.month_ref, any_value(m.price) AS price,
           CASE WHEN count(*) = 13 THEN sum(CASE WHEN abs(datediff('month', m.month_ref, n.month_ref)) = 6
                                                 THEN n.price / 2 ELSE n.price END) / 12 END AS trend
    FROM monthly m JOIN monthly n
      ON m.commodity_code = n.commodity_code AND m.region_code = n.region_code AND m.currency_code = n.currency_code
     AND m.unit = n.unit AND n.month_ref BETWEEN m.month_ref - INTERVAL 6 MONTH AND m.month_ref + INTERVAL 6 MONTH
    GROUP BY ALL
), raw AS (
    SELECT commodity_code, region_code, currency_code, unit, month(month_ref) AS calendar_month,
           median(price / trend) AS factor, count(trend) AS n
    FROM trends GROUP BY ALL
), factors AS (
    SELECT *, avg(factor) OVER series AS mean, count(*) FILTER (WHERE n >= 3) OVER series AS enough
    FROM raw WINDOW series AS (PARTITION BY commodity_code, region_code, currency_code, unit)
)
SELECT t.commodity_code, t.region_code, t.currency_code, t.unit, month_ref, price,
       CASE WHEN enough = 12 THEN factor / mean END AS seasonal_factor,
       CASE WHEN enough = 12 THEN price / (factor / mean) END AS adjusted_price
FROM trends t JOIN factors f
  ON t.commodity_code = f.commodity_code AND t.region_code = f.region_code AND t.currency_code = f.currency_code
 AND t.unit = f.unit AND month(t.month_ref) = f.calendar_month
