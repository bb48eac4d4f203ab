-- Each distinct raw commodity name mapped through the six-entry dictionary.
SELECT commodity_name,
       CASE upper(regexp_replace(commodity_name, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g'))
            WHEN 'FOOD PRICE INDEX' THEN 'FOOD_PRICE_INDEX'
            WHEN 'MEAT' THEN 'MEAT' WHEN 'DAIRY' THEN 'DAIRY' WHEN 'CEREALS' THEN 'CEREALS'
            WHEN 'OILS' THEN 'OILS' WHEN 'SUGAR' THEN 'SUGAR' ELSE 'UNKNOWN' END AS commodity_code
FROM (SELECT DISTINCT commodity_name FROM raw_records)
