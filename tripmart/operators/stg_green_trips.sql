-- uses: current_deliveries
-- Current green rows in the staged trip schema.
SELECT
    'green' AS taxi_type,
    CAST(VendorID AS INTEGER) AS vendor_id,
    CAST(lpep_pickup_datetime AS TIMESTAMP) AS pickup_datetime,
    CAST(lpep_dropoff_datetime AS TIMESTAMP) AS dropoff_datetime,
    CAST(round_even(CASE WHEN isnan(passenger_count) THEN NULL ELSE passenger_count END, 0) AS INTEGER) AS passenger_count,
    CAST(CAST(CASE WHEN isnan(trip_distance) THEN NULL ELSE trip_distance END AS VARCHAR) AS DECIMAL(10,2)) AS trip_distance,
    CAST(round_even(CASE WHEN isnan(RatecodeID) THEN NULL ELSE RatecodeID END, 0) AS INTEGER) AS rate_code_id,
    nullif(store_and_fwd_flag, '') AS store_and_fwd_flag,
    CAST(PULocationID AS INTEGER) AS pu_location_id,
    CAST(DOLocationID AS INTEGER) AS do_location_id,
    CAST(round_even(CASE WHEN isnan(payment_type) THEN NULL ELSE payment_type END, 0) AS INTEGER) AS payment_type,
    CAST(CAST(CASE WHEN isnan(trip_type) THEN NULL ELSE trip_type END AS VARCHAR) AS DECIMAL(10,2)) AS trip_type,
    CAST(CAST(CASE WHEN isnan(fare_amount) THEN NULL ELSE fare_amount END AS VARCHAR) AS DECIMAL(10,2)) AS fare_amount,
    CAST(CAST(CASE WHEN isnan(extra) THEN NULL ELSE extra END AS VARCHAR) AS DECIMAL(10,2)) AS extra,
    CAST(CAST(CASE WHEN isnan(mta_tax) THEN NULL ELSE mta_tax END AS VARCHAR) AS DECIMAL(10,2)) AS mta_tax,
    CAST(CAST(CASE WHEN isnan(tip_amount) THEN NULL ELSE tip_amount END AS VARCHAR) AS DECIMAL(10,2)) AS tip_amount,
    CAST(CAST(CASE WHEN isnan(tolls_amount) THEN NULL ELSE tolls_amount END AS VARCHAR) AS DECIMAL(10,2)) AS tolls_amount,
    CAST(CAST(CASE WHEN isnan(improvement_surcharge) THEN NULL ELSE improvement_surcharge END AS VARCHAR) AS DECIMAL(10,2)) AS improvement_surcharge,
    CAST(CAST(CASE WHEN isnan(total_amount) THEN NULL ELSE total_amount END AS VARCHAR) AS DECIMAL(10,2)) AS total_amount,
    CAST(CAST(CASE WHEN isnan(congestion_surcharge) THEN NULL ELSE congestion_surcharge END AS VARCHAR) AS DECIMAL(10,2)) AS congestion_surcharge,
    CAST(NULL AS DECIMAL(10,2)) AS airport_fee,
    CAST(CAST(CASE WHEN isnan(ehail_fee) THEN NULL ELSE ehail_fee END AS VARCHAR) AS DECIMAL(10,2)) AS ehail_fee,
    CAST(CAST(CASE WHEN isnan(cbd_congestion_fee) THEN NULL ELSE cbd_congestion_fee END AS VARCHAR) AS DECIMAL(10,2)) AS cbd_congestion_fee,
    source_file
FROM green_tripdata
WHERE delivery_id IN (SELECT delivery_id FROM current_deliveries)
