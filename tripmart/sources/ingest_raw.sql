-- Every delivered yellow row as a raw row (load time left out).
SELECT
    CAST(VendorID AS INTEGER) AS vendor_id,
    CAST(tpep_pickup_datetime AS TIMESTAMP) AS tpep_pickup_datetime,
    CAST(tpep_dropoff_datetime AS TIMESTAMP) AS tpep_dropoff_datetime,
    CASE WHEN isnan(passenger_count) THEN NULL ELSE CAST(passenger_count AS DOUBLE) END AS passenger_count,
    CASE WHEN isnan(trip_distance) THEN NULL ELSE CAST(trip_distance AS DOUBLE) END AS trip_distance,
    CASE WHEN isnan(RatecodeID) THEN NULL ELSE CAST(RatecodeID AS DOUBLE) END AS rate_code_id,
    nullif(store_and_fwd_flag, '') AS store_and_fwd_flag,
    CAST(PULocationID AS INTEGER) AS pu_location_id,
    CAST(DOLocationID AS INTEGER) AS do_location_id,
    CAST(payment_type AS DOUBLE) AS payment_type,
    CASE WHEN isnan(fare_amount) THEN NULL ELSE fare_amount END AS fare_amount,
    CASE WHEN isnan(extra) THEN NULL ELSE extra END AS extra,
    CASE WHEN isnan(mta_tax) THEN NULL ELSE mta_tax END AS mta_tax,
    CASE WHEN isnan(tip_amount) THEN NULL ELSE tip_amount END AS tip_amount,
    CASE WHEN isnan(tolls_amount) THEN NULL ELSE tolls_amount END AS tolls_amount,
    CASE WHEN isnan(improvement_surcharge) THEN NULL ELSE improvement_surcharge END AS improvement_surcharge,
    CASE WHEN isnan(total_amount) THEN NULL ELSE total_amount END AS total_amount,
    CASE WHEN isnan(congestion_surcharge) THEN NULL ELSE congestion_surcharge END AS congestion_surcharge,
    CASE WHEN isnan(Airport_fee) THEN NULL ELSE Airport_fee END AS airport_fee,
    CASE WHEN isnan(cbd_congestion_fee) THEN NULL ELSE cbd_congestion_fee END AS cbd_congestion_fee,
    source_file AS _source_file
FROM yellow_tripdata
