-- Each distinct reference period of the form YYYY-M or YYYY-MM, as the
-- first day of that month.
SELECT ref_period,
       make_date(CAST(split_part(ref_period, '-', 1) AS INT), CAST(split_part(ref_period, '-', 2) AS INT), 1) AS price_month
FROM (SELECT DISTINCT ref_period FROM raw_records)
WHERE regexp_full_match(ref_period, '[0-9]{4}-(?:0?[1-9]|1[0-2])')
