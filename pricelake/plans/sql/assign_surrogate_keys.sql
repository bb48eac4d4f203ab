-- One id per batch grain: the stored id, or the next ids above the largest
-- stored one in grain order.
WITH cur AS (
    SELECT * EXCLUDE (rk) FROM (
        SELECT *, dense_rank() OVER (PARTITION BY source_system ORDER BY ingested_at DESC, run_id DESC) AS rk
        FROM processed_prices) WHERE rk = 1
), conf AS (
    SELECT CAST(NULL AS BIGINT) AS observation_id, d.commodity_id,
           (SELECT min(region_id) FROM region_dim WHERE region_code = 'GLOBAL') AS region_id,
           CAST(date_trunc('month', c.price_month) AS DATE) AS price_month,
           CAST(c.price_value AS DECIMAL(14,4)) AS price_value,
           coalesce(c.currency_code, 'INDEX_POINTS') AS currency_code,
           coalesce(c.unit, 'index_points') AS unit,
           c.source_system,
           coalesce(c.source_url, '') AS source_url,
           (SELECT max(strptime(run_id, '%Y%m%d_%H%M%S')) FROM cur) AS ingested_at,
           c.source_record_id
    FROM cur c JOIN commodity_dim d USING (commodity_code)
), winners AS (
    SELECT * EXCLUDE (num, pick) FROM (
        SELECT *, row_number() OVER (
                   PARTITION BY commodity_id, region_id, price_month, source_system
                   ORDER BY num DESC NULLS LAST, price_value DESC, currency_code DESC, unit DESC,
                            source_url DESC, ingested_at DESC, source_record_id DESC) AS pick
        FROM (SELECT *, CASE WHEN regexp_full_match(string_split(source_record_id, '_')[-1], '[0-9]{1,18}')
                             THEN CAST(string_split(source_record_id, '_')[-1] AS BIGINT) END AS num
              FROM conf)) WHERE pick = 1
), ids AS (
    SELECT w.commodity_id, w.region_id, w.price_month, w.source_system,
           coalesce(f.observation_id,
                    (SELECT max(observation_id) FROM price_facts)
                    + row_number() OVER (PARTITION BY f.observation_id IS NULL
                                         ORDER BY w.commodity_id, w.region_id, w.price_month, w.source_system)) AS observation_id
    FROM winners w
    LEFT JOIN price_facts f USING (commodity_id, region_id, price_month, source_system)
)
SELECT observation_id, commodity_id, region_id, price_month, source_system FROM ids
