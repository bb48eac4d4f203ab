-- Months with no fact row strictly between each series' first and last month.
WITH spans AS (
    SELECT commodity_id, region_id, source_system,
           min(price_month) AS first_m, max(price_month) AS last_m
    FROM price_facts GROUP BY ALL
), candidates AS (
    SELECT commodity_id, region_id, source_system,
           CAST(unnest(generate_series(first_m + INTERVAL 1 MONTH, last_m - INTERVAL 1 MONTH,
                                       INTERVAL 1 MONTH)) AS DATE) AS missing_month
    FROM spans
    WHERE last_m >= first_m + INTERVAL 2 MONTH
)
SELECT c.* FROM candidates c
WHERE NOT EXISTS (
    SELECT 1 FROM price_facts f
    WHERE f.commodity_id = c.commodity_id AND f.region_id = c.region_id
      AND f.source_system = c.source_system AND f.price_month = c.missing_month)
