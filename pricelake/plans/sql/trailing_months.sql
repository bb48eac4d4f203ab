-- Fact rows from the first day of the month twelve months before today on.
SELECT * FROM price_facts
WHERE price_month >= CAST(date_trunc('month', current_date) - INTERVAL 12 MONTH AS DATE)
