-- uses: fact_trips, dim_zone
SELECT a.pickup_date, a.pickup_hour, a.taxi_type, a.location_id, z.borough, a.trip_count, a.avg_fare, a.avg_tip_pct
FROM (
    SELECT
        pickup_date,
        pickup_hour,
        taxi_type,
        pu_location_id AS location_id,
        CAST(count(*) AS BIGINT) AS trip_count,
        CAST(sum(fare_amount) AS DOUBLE) / count(fare_amount) AS avg_fare,
        CAST(sum(tip_pct) AS DOUBLE) / nullif(count(tip_pct), 0) AS avg_tip_pct
    FROM fact_trips
    GROUP BY 1, 2, 3, 4
) a
LEFT JOIN dim_zone z ON z.location_id = a.location_id
