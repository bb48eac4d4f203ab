-- Complete runs with their distinct entries (name and month), those that no later
-- run of the feed holds, and whether the run can go to the archive.
WITH records AS (
    SELECT DISTINCT * FROM raw_records
), sound AS (
    SELECT source_name, ingested_at, run_id
    FROM (SELECT source_name, ingested_at, run_id, count(*) AS n FROM records GROUP BY ALL)
    JOIN (SELECT source_system AS source_name, regexp_replace(partition_ingested_at, '^ingested_at=', '') AS ingested_at,
                 regexp_replace(partition_run_id, '^run_id=', '') AS run_id, max(row_count) AS rows_named
          FROM ingest_log GROUP BY ALL) USING (source_name, ingested_at, run_id)
    WHERE n = rows_named
), entries AS (
    SELECT DISTINCT source_name, ingested_at, run_id,
           upper(regexp_replace(commodity_name, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g')) AS name,
           make_date(CAST(split_part(ref_period, '-', 1) AS INT), CAST(split_part(ref_period, '-', 2) AS INT), 1) AS month
    FROM records SEMI JOIN sound USING (source_name, ingested_at, run_id)
    WHERE regexp_full_match(ref_period, '[0-9]{4}-(?:0?[1-9]|1[0-2])')
), placed AS (
    SELECT *, lead(run_id) OVER (PARTITION BY source_name, name, month ORDER BY ingested_at, run_id) IS NULL AS is_last
    FROM entries
), runs AS (
    SELECT source_name, ingested_at, run_id, count(name) AS entries, count(*) FILTER (WHERE is_last) AS last_entries
    FROM sound LEFT JOIN placed USING (source_name, ingested_at, run_id) GROUP BY ALL
)
SELECT *, last_entries = 0 AND lead(run_id) OVER (PARTITION BY source_name ORDER BY ingested_at, run_id) IS NOT NULL AS archived
FROM runs
