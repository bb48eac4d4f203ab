-- Each distinct raw commodity name, stripped of Unicode white space,
-- upper-cased, UNKNOWN when nothing is left.
SELECT commodity_name,
       coalesce(nullif(upper(regexp_replace(commodity_name, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g')), ''),
                'UNKNOWN') AS normalized_name
FROM (SELECT DISTINCT commodity_name FROM raw_records)
