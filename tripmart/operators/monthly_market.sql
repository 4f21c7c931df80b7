-- uses: agg_daily_zone
SELECT
    CAST(date_trunc('month', pickup_date) AS DATE) AS month,
    taxi_type,
    CAST(sum(trip_count) AS BIGINT) AS trips,
    CAST(sum(total_revenue) AS DECIMAL(20,2)) AS revenue,
    CAST(sum(total_revenue) AS DOUBLE) / CAST(sum(trip_count) AS DOUBLE) AS avg_fare,
    sum(avg_trip_distance * trip_count) / CAST(sum(CASE WHEN avg_trip_distance IS NOT NULL THEN trip_count END) AS DOUBLE) AS avg_distance,
    CAST(sum(cbd_trip_count) AS BIGINT) AS cbd_trips
FROM agg_daily_zone
WHERE pickup_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
GROUP BY 1, 2
