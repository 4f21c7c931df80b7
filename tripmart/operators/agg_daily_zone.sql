-- uses: fact_trips, dim_zone
SELECT
    a.pickup_date, a.taxi_type, a.location_id, z.borough, z.zone,
    a.trip_count, a.total_revenue, a.avg_fare, a.avg_tip_pct, a.avg_trip_distance,
    a.avg_trip_duration_minutes, a.cbd_trip_count
FROM (
    SELECT
        pickup_date,
        taxi_type,
        pu_location_id AS location_id,
        CAST(count(*) AS BIGINT) AS trip_count,
        CAST(sum(total_amount) AS DECIMAL(20,2)) AS total_revenue,
        CAST(sum(fare_amount) AS DOUBLE) / count(fare_amount) AS avg_fare,
        CAST(sum(tip_pct) AS DOUBLE) / nullif(count(tip_pct), 0) AS avg_tip_pct,
        CAST(sum(trip_distance) AS DOUBLE) / count(trip_distance) AS avg_trip_distance,
        CAST(sum(epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) AS DOUBLE)
            / count(epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 60000000.0 AS avg_trip_duration_minutes,
        CAST(count(*) FILTER (WHERE is_cbd_trip) AS BIGINT) AS cbd_trip_count
    FROM fact_trips
    GROUP BY 1, 2, 3
) a
LEFT JOIN dim_zone z ON z.location_id = a.location_id
