-- Each feed's latest run that has a manifest and at least the rows it names,
-- with the days from it to today.
WITH rec AS (
    SELECT source_name, ingested_at, run_id, count(*) AS n FROM raw_records GROUP BY ALL
), man AS (
    SELECT source_system AS source_name, regexp_replace(partition_ingested_at, '^ingested_at=', '') AS ingested_at,
           regexp_replace(partition_run_id, '^run_id=', '') AS run_id, max(row_count) AS rows_named
    FROM ingest_log GROUP BY ALL
), latest AS (
    SELECT source_name, ingested_at, run_id FROM rec JOIN man USING (source_name, ingested_at, run_id)
    WHERE n >= rows_named
    QUALIFY row_number() OVER (PARTITION BY source_name ORDER BY ingested_at DESC, run_id DESC) = 1
)
SELECT source_name, ingested_at, run_id,
       CAST(date_diff('day', TRY_CAST(ingested_at AS DATE), current_date) AS INT) AS days_since
FROM (SELECT source_name FROM rec UNION SELECT source_name FROM man) LEFT JOIN latest USING (source_name)
