-- Each distinct raw price text read as a plain decimal number, clipped at
-- zero; anything unreadable is 0.0.
WITH t AS (
    SELECT price_text, regexp_replace(price_text, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS p
    FROM (SELECT DISTINCT price_text FROM raw_records)
)
SELECT price_text,
       CASE WHEN regexp_full_match(p, '[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?')
                 AND TRY_CAST(p AS DOUBLE) > 0 THEN TRY_CAST(p AS DOUBLE) ELSE 0.0 END AS price_value
FROM t
