-- uses: dq_summary
SELECT taxi_type, total_trips, clean_trips, rejected_trips,
    CAST(CAST((rejected_trips * 2000 + total_trips) // (2 * total_trips) AS DECIMAL(18,0)) * 0.1 AS DECIMAL(10,1)) AS rejection_rate_pct
FROM (
    SELECT taxi_type, CAST(sum(total_trips) AS BIGINT) AS total_trips, CAST(sum(clean_trips) AS BIGINT) AS clean_trips,
           CAST(sum(rejected_trips) AS BIGINT) AS rejected_trips
    FROM dq_summary WHERE month BETWEEN DATE '2025-01-01' AND DATE '2025-12-31' GROUP BY 1
) s
