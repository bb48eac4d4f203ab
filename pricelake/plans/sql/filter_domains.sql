-- Sorted distinct commodities and regions, first and last year.
WITH cur AS (
    SELECT * EXCLUDE (rk) FROM (
        SELECT *, dense_rank() OVER (PARTITION BY source_system ORDER BY ingested_at DESC, run_id DESC) AS rk
        FROM processed_prices) WHERE rk = 1
)
SELECT coalesce(list_sort(list_distinct(list(commodity_code))), []) AS commodities,
       coalesce(list_sort(list_distinct(list(region_code))), []) AS regions,
       CAST(year(min(price_month)) AS INTEGER) AS min_year,
       CAST(year(max(price_month)) AS INTEGER) AS max_year
FROM cur
