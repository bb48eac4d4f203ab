-- Every fact row labelled against its commodity's 1.5 IQR fences.
WITH s AS (
    SELECT commodity_id,
           quantile_cont(CAST(price_value AS DOUBLE), 0.25) AS q1,
           quantile_cont(CAST(price_value AS DOUBLE), 0.75) AS q3
    FROM price_facts GROUP BY commodity_id
)
SELECT f.observation_id,
       CASE WHEN f.price_value < 0 THEN 'NEGATIVE_PRICE'
            WHEN CAST(f.price_value AS DOUBLE) < s.q1 - 1.5 * (s.q3 - s.q1)
              OR CAST(f.price_value AS DOUBLE) > s.q3 + 1.5 * (s.q3 - s.q1) THEN 'IQR_OUTLIER'
            ELSE 'OK' END AS anomaly_type
FROM price_facts f JOIN s USING (commodity_id)
