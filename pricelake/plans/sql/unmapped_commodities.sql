-- Raw names without a commodity code, and the single dimension entry that reads
-- the same without case, accents and punctuation.
WITH names AS (
    SELECT upper(regexp_replace(commodity_name, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g')) AS name,
           count(*) AS records, count(DISTINCT source_name) AS feeds
    FROM raw_records GROUP BY ALL
), spellings AS (
    SELECT DISTINCT commodity_id, commodity_code,
           trim(regexp_replace(strip_accents(upper(unnest([commodity_code, display_name]))), '[^\p{L}\p{Nd}]+', ' ', 'g')) AS folded
    FROM commodity_dim
), entries AS (
    SELECT folded, min(commodity_code) AS suggested_code FROM spellings WHERE folded <> ''
    GROUP BY folded HAVING count(*) = 1
)
SELECT name, records, feeds, suggested_code
FROM names LEFT JOIN entries
  ON folded = trim(regexp_replace(strip_accents(name), '[^\p{L}\p{Nd}]+', ' ', 'g'))
WHERE name IS NULL OR name NOT IN ('FOOD PRICE INDEX', 'MEAT', 'DAIRY', 'CEREALS', 'OILS', 'SUGAR')
