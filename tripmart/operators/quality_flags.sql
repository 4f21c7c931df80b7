-- uses: trip_metrics
SELECT
    *,
    is_valid_fare AND is_valid_distance AND is_valid_passenger_count AND is_valid_duration
        AND is_known_zone AND is_valid_pickup_year AS is_valid_trip
FROM (
    SELECT
        *,
        coalesce(fare_amount > 0 AND total_amount > 0, false) AS is_valid_fare,
        coalesce(trip_distance > 0 AND trip_distance < 100, false) AS is_valid_distance,
        coalesce(passenger_count BETWEEN 1 AND 6, false) AS is_valid_passenger_count,
        coalesce(trip_duration_minutes > 0 AND trip_duration_minutes < 480, false) AS is_valid_duration,
        coalesce(pu_location_id NOT IN (264, 265) AND do_location_id NOT IN (264, 265), false) AS is_known_zone,
        coalesce(year(pickup_datetime) BETWEEN 2024 AND 2026, false) AS is_valid_pickup_year
    FROM trip_metrics
) f
