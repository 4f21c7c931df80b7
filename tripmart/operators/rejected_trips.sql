-- uses: quality_flags
SELECT
    taxi_type, source_file, pickup_datetime, pu_location_id, do_location_id, fare_amount, trip_distance,
    trip_duration_minutes, passenger_count,
    list_filter([
        CASE WHEN NOT is_valid_fare THEN 'invalid_fare' END,
        CASE WHEN NOT is_valid_distance THEN 'invalid_distance' END,
        CASE WHEN NOT is_valid_passenger_count THEN 'invalid_passenger_count' END,
        CASE WHEN NOT is_valid_duration THEN 'invalid_duration' END,
        CASE WHEN NOT is_known_zone THEN 'unknown_zone' END,
        CASE WHEN NOT is_valid_pickup_year THEN 'invalid_pickup_year' END
    ], lambda r: r IS NOT NULL) AS rejection_reasons
FROM quality_flags
WHERE NOT is_valid_trip
