-- The commodity dimension plus every processed code it lacks, numbered
-- after the largest id in code order.
WITH cand AS (
    SELECT DISTINCT commodity_code FROM processed_prices
    WHERE commodity_code NOT IN (SELECT commodity_code FROM commodity_dim)
)
SELECT commodity_id, commodity_code, display_name, category, notes FROM commodity_dim
UNION ALL
SELECT (SELECT max(commodity_id) FROM commodity_dim) + row_number() OVER (ORDER BY commodity_code),
       commodity_code, commodity_code, CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR)
FROM cand
