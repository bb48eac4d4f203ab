-- Current processed rows a fact load drops (unknown code) or collapses
-- (repeated commodity and month within a feed), per feed and reason.
WITH cur AS (
    SELECT * EXCLUDE (rk) FROM (
        SELECT *, dense_rank() OVER (PARTITION BY source_system ORDER BY ingested_at DESC, run_id DESC) AS rk
        FROM processed_prices) WHERE rk = 1
), unknown AS (
    SELECT source_system, 'UNKNOWN_CODE' AS reason, count(*) AS rows
    FROM cur WHERE commodity_code NOT IN (SELECT commodity_code FROM commodity_dim)
    GROUP BY 1
), dup AS (
    SELECT source_system, 'DUPLICATE_GRAIN' AS reason, sum(c - 1) AS rows
    FROM (SELECT source_system, commodity_code, price_month, count(*) AS c
          FROM cur WHERE commodity_code IN (SELECT commodity_code FROM commodity_dim)
          GROUP BY ALL)
    GROUP BY 1
)
SELECT source_system, reason, CAST(rows AS BIGINT) AS rows
FROM (SELECT * FROM unknown UNION ALL SELECT * FROM dup)
WHERE rows > 0
