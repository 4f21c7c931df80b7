-- uses: agg_hourly_demand
SELECT CAST(dayofweek(pickup_date) AS INTEGER) AS day_of_week, pickup_hour, CAST(sum(trip_count) AS BIGINT) AS trips
FROM agg_hourly_demand
WHERE taxi_type = 'yellow' AND pickup_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
GROUP BY 1, 2
