-- Raw runs whose record count differs from their manifest, or that have
-- only one of the two.
WITH rec AS (
    SELECT source_name, ingested_at, run_id, count(*) AS record_rows FROM raw_records GROUP BY ALL
), man AS (
    SELECT source_system AS source_name,
           regexp_replace(partition_ingested_at, '^ingested_at=', '') AS ingested_at,
           regexp_replace(partition_run_id, '^run_id=', '') AS run_id,
           max(row_count) AS manifest_rows
    FROM ingest_log GROUP BY ALL
), both_ AS (
    SELECT coalesce(r.source_name, m.source_name) AS source_name,
           coalesce(r.ingested_at, m.ingested_at) AS ingested_at,
           coalesce(r.run_id, m.run_id) AS run_id,
           coalesce(r.record_rows, 0) AS record_rows, m.manifest_rows
    FROM rec r FULL OUTER JOIN man m USING (source_name, ingested_at, run_id)
)
SELECT source_name, ingested_at, run_id,
       CASE WHEN manifest_rows IS NULL THEN 'NO_MANIFEST'
            WHEN record_rows = 0 THEN 'NO_RECORDS'
            WHEN record_rows < manifest_rows THEN 'SHORT' ELSE 'LONG' END AS state,
       CAST(record_rows AS BIGINT) AS record_rows, CAST(manifest_rows AS BIGINT) AS manifest_rows
FROM both_
WHERE manifest_rows IS NULL OR record_rows <> manifest_rows
