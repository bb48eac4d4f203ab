-- Distinct records of the runs that then hold exactly what their manifest names.
WITH records AS (
    SELECT DISTINCT * FROM raw_records
), sound AS (
    SELECT source_name, ingested_at, run_id
    FROM (SELECT source_name, ingested_at, run_id, count(*) AS n FROM records GROUP BY ALL)
    JOIN (SELECT source_system AS source_name, regexp_replace(partition_ingested_at, '^ingested_at=', '') AS ingested_at,
                 regexp_replace(partition_run_id, '^run_id=', '') AS run_id, max(row_count) AS rows_named
          FROM ingest_log GROUP BY ALL) USING (source_name, ingested_at, run_id)
    WHERE n = rows_named
)
SELECT records.* FROM records SEMI JOIN sound USING (source_name, ingested_at, run_id)
