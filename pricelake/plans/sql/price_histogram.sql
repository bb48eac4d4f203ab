-- Forty equal-width bins over current prices, empty bins kept.
WITH cur AS (
    SELECT * EXCLUDE (rk) FROM (
        SELECT *, dense_rank() OVER (PARTITION BY source_system ORDER BY ingested_at DESC, run_id DESC) AS rk
        FROM processed_prices) WHERE rk = 1
), v AS (
    SELECT price_value AS v FROM cur WHERE price_value IS NOT NULL AND NOT isnan(price_value)
), r AS (
    SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
           CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi
    FROM v HAVING count(*) > 0
), rw AS (SELECT lo, hi, (hi - lo) / 40.0 AS w FROM r),
b AS (SELECT CAST(least(floor((v - lo) / w), 39) AS INTEGER) AS bin, count(*) AS c FROM v, rw GROUP BY 1)
SELECT CAST(i AS INTEGER) AS bin, lo + i * w AS lower_edge, lo + (i + 1) * w AS upper_edge,
       CAST(coalesce(c, 0) AS BIGINT) AS count
FROM rw, range(40) t(i) LEFT JOIN b ON b.bin = i
ORDER BY bin
