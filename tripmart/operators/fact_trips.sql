-- uses: dedupe_trips
SELECT
    trip_id, taxi_type, vendor_id, pickup_datetime, dropoff_datetime,
    CAST(pickup_datetime AS DATE) AS pickup_date,
    CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour,
    pu_location_id, do_location_id, passenger_count, trip_distance, trip_duration_minutes, payment_type,
    fare_amount, extra, mta_tax, tip_amount, tip_pct, tolls_amount, improvement_surcharge,
    congestion_surcharge, airport_fee, cbd_congestion_fee, total_amount, is_cbd_trip
FROM dedupe_trips
