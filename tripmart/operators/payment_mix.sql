-- uses: fact_trips
SELECT payment_label, taxi_type,
    CAST(round(CAST(CAST(CAST(n AS DOUBLE) / CAST(sum(n) OVER (PARTITION BY taxi_type) AS DOUBLE) * 100 AS VARCHAR) AS DECIMAL(38,12)), 1) AS DOUBLE) AS share_pct
FROM (
    SELECT CASE payment_type WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge'
                             WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' END AS payment_label,
           taxi_type, count(*) AS n
    FROM fact_trips WHERE pickup_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
    GROUP BY 1, 2
) c
