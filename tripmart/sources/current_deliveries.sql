-- The latest accepted delivery of every landed file.
SELECT delivery_id, source_file, fleet
FROM (
    SELECT
        delivery_id,
        source_file,
        split_part(regexp_extract(source_file, '[^/]*$'), '_', 1) AS fleet,
        row_number() OVER (PARTITION BY source_file ORDER BY delivered_at DESC, delivery_id DESC) AS rn
    FROM file_deliveries
    WHERE list_has_all(
        column_names,
        CASE split_part(regexp_extract(source_file, '[^/]*$'), '_', 1)
            WHEN 'yellow' THEN ['VendorID', 'tpep_pickup_datetime', 'tpep_dropoff_datetime', 'passenger_count',
                                'trip_distance', 'RatecodeID', 'store_and_fwd_flag', 'PULocationID', 'DOLocationID',
                                'payment_type', 'fare_amount', 'extra', 'mta_tax', 'tip_amount', 'tolls_amount',
                                'improvement_surcharge', 'total_amount', 'congestion_surcharge', 'Airport_fee',
                                'cbd_congestion_fee']
            WHEN 'green' THEN ['VendorID', 'lpep_pickup_datetime', 'lpep_dropoff_datetime', 'store_and_fwd_flag',
                               'RatecodeID', 'PULocationID', 'DOLocationID', 'passenger_count', 'trip_distance',
                               'fare_amount', 'extra', 'mta_tax', 'tip_amount', 'tolls_amount', 'ehail_fee',
                               'improvement_surcharge', 'total_amount', 'payment_type', 'trip_type',
                               'congestion_surcharge', 'cbd_congestion_fee']
            ELSE []
        END
    )
) d
WHERE rn = 1
