-- uses: quality_flags
SELECT
    md5(concat_ws('-',
        coalesce(CAST(taxi_type AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
        coalesce(CAST(source_file AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
        coalesce(CAST(pickup_datetime AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
        coalesce(CAST(dropoff_datetime AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
        coalesce(CAST(pu_location_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
        coalesce(CAST(do_location_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
        coalesce(CAST(vendor_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
        coalesce(CAST(fare_amount AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
        coalesce(CAST(trip_distance AS VARCHAR), '_dbt_utils_surrogate_key_null_')
    )) AS trip_id,
    *
FROM quality_flags
