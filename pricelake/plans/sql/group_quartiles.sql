-- Exact interpolated first and third quartile of price per commodity id.
SELECT commodity_id,
       quantile_cont(CAST(price_value AS DOUBLE), 0.25) AS q1,
       quantile_cont(CAST(price_value AS DOUBLE), 0.75) AS q3
FROM price_facts GROUP BY commodity_id ORDER BY commodity_id
