-- Figures of the monthly report that differ before and after the current
-- processed rows are upserted into the fact table.
WITH cur AS (
    SELECT * EXCLUDE (rk) FROM (
        SELECT *, dense_rank() OVER (PARTITION BY source_system ORDER BY ingested_at DESC, run_id DESC) AS rk
        FROM processed_prices) WHERE rk = 1
), batch AS (
    SELECT d.commodity_id, (SELECT min(region_id) FROM region_dim WHERE region_code = 'GLOBAL') AS region_id,
           CAST(date_trunc('month', c.price_month) AS DATE) AS price_month, c.source_system,
           CAST(c.price_value AS DECIMAL(14,4)) AS price_value,
           TRY_CAST(string_split(c.source_record_id, '_')[-1] AS BIGINT) AS num
    FROM cur c JOIN commodity_dim d USING (commodity_code)
), winners AS (
    SELECT commodity_id, region_id, price_month, source_system, price_value FROM batch
    QUALIFY row_number() OVER (PARTITION BY commodity_id, region_id, price_month, source_system
                               ORDER BY num DESC NULLS LAST, price_value DESC) = 1
), facts AS (
    SELECT 'old' AS report, commodity_id, price_month, price_value FROM price_facts
    UNION ALL
    SELECT 'new', commodity_id, price_month, price_value FROM price_facts
    ANTI JOIN winners USING (commodity_id, region_id, price_month, source_system)
    UNION ALL
    SELECT 'new', commodity_id, price_month, price_value FROM winners
), means AS (
    SELECT report, commodity_code, CAST(date_trunc('month', price_month) AS DATE) AS month_ref,
           sum(CAST(price_value * 10000 AS HUGEINT)) AS s, count(*) AS n
    FROM facts JOIN commodity_dim USING (commodity_id) GROUP BY ALL
), lagged AS (
    SELECT *, lag(a) OVER (PARTITION BY report, commodity_code ORDER BY month_ref) AS p
    FROM (SELECT report, commodity_code, month_ref, sign(s) * ((2 * abs(s) + n) // (2 * n)) AS a FROM means)
), figures AS (
    SELECT report, commodity_code, month_ref,
           CAST(CAST(a AS DECIMAL(18, 0)) * CAST(0.0001 AS DECIMAL(5, 4)) AS DECIMAL(14, 4)) AS mean,
           CASE WHEN p <> 0 THEN
               CAST(sign(a - p) * sign(p) * ((20000 * abs(a - p) + abs(p)) // (2 * abs(p))) AS DOUBLE) / 100 END AS change
    FROM lagged
)
SELECT n.commodity_code, n.month_ref, o.mean AS old_avg_price, n.mean AS new_avg_price,
       o.change AS old_mom_pct_change, n.change AS new_mom_pct_change
FROM (FROM figures WHERE report = 'new') n
LEFT JOIN (FROM figures WHERE report = 'old') o USING (commodity_code, month_ref)
WHERE o.mean IS DISTINCT FROM n.mean OR o.change IS DISTINCT FROM n.change
