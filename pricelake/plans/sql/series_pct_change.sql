-- Per fact row: the previous present month's price of its series and the
-- change in percent, two decimals half away from zero.
WITH u AS (
    SELECT observation_id, CAST(price_value * 10000 AS HUGEINT) AS a,
           lag(CAST(price_value * 10000 AS HUGEINT)) OVER (
               PARTITION BY commodity_id, region_id, source_system ORDER BY price_month) AS p
    FROM price_facts
)
SELECT observation_id,
       CAST(CAST(p AS DECIMAL(18, 0)) * CAST(0.0001 AS DECIMAL(5, 4)) AS DECIMAL(14, 4)) AS prev_price,
       CASE WHEN p IS NULL OR p = 0 THEN NULL
            ELSE CAST(sign(a - p) * sign(p) * ((20000 * abs(a - p) + abs(p)) // (2 * abs(p))) AS DOUBLE) / 100 END AS pct_change
FROM u
