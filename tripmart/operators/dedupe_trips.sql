-- uses: trip_surrogate_key
-- One valid row per key: highest tip, null first; ties by the remaining fact columns.
SELECT * EXCLUDE (rn)
FROM (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY trip_id
            ORDER BY tip_amount DESC NULLS FIRST,
                taxi_type ASC NULLS FIRST, vendor_id ASC NULLS FIRST, pickup_datetime ASC NULLS FIRST,
                dropoff_datetime ASC NULLS FIRST, pu_location_id ASC NULLS FIRST, do_location_id ASC NULLS FIRST,
                passenger_count ASC NULLS FIRST, trip_distance ASC NULLS FIRST, trip_duration_minutes ASC NULLS FIRST,
                payment_type ASC NULLS FIRST, fare_amount ASC NULLS FIRST, extra ASC NULLS FIRST,
                mta_tax ASC NULLS FIRST, tip_pct ASC NULLS FIRST, tolls_amount ASC NULLS FIRST,
                improvement_surcharge ASC NULLS FIRST, congestion_surcharge ASC NULLS FIRST,
                airport_fee ASC NULLS FIRST, cbd_congestion_fee ASC NULLS FIRST, total_amount ASC NULLS FIRST,
                is_cbd_trip ASC NULLS FIRST, rate_code_id ASC NULLS FIRST, store_and_fwd_flag ASC NULLS FIRST,
                trip_type ASC NULLS FIRST, ehail_fee ASC NULLS FIRST
        ) AS rn
    FROM trip_surrogate_key
    WHERE is_valid_trip
) k
WHERE rn = 1
