-- uses: fact_trips
-- Fare per mile from whole cents; the reported value is rounded exactly, the
-- z-score half away from zero on its shortest decimal text.
SELECT
    trip_id, taxi_type, pickup_datetime, pu_location_id, trip_distance, fare_amount,
    CAST(CAST(sign(fc) * ((abs(fc) * 200 + dc) // (2 * dc)) AS DECIMAL(38,0)) * 0.01 AS DOUBLE) AS fare_per_mile,
    CAST(round(CAST(CAST(z AS VARCHAR) AS DECIMAL(38,12)), 2) AS DOUBLE) AS fare_per_mile_zscore
FROM (
    SELECT b.*, (b.fpm - s.m) / s.sd AS z, s.sd
    FROM (
        SELECT *, CAST(fare_amount * 100 AS BIGINT) AS fc, CAST(trip_distance * 100 AS BIGINT) AS dc,
               CAST(CAST(fare_amount * 100 AS BIGINT) AS DOUBLE) / CAST(CAST(trip_distance * 100 AS BIGINT) AS DOUBLE) AS fpm
        FROM fact_trips WHERE trip_distance >= 0.5
    ) b
    JOIN (
        SELECT taxi_type,
               avg(CAST(CAST(fare_amount * 100 AS BIGINT) AS DOUBLE) / CAST(CAST(trip_distance * 100 AS BIGINT) AS DOUBLE)) AS m,
               stddev_samp(CAST(CAST(fare_amount * 100 AS BIGINT) AS DOUBLE) / CAST(CAST(trip_distance * 100 AS BIGINT) AS DOUBLE)) AS sd
        FROM fact_trips WHERE trip_distance >= 0.5 GROUP BY 1
    ) s ON s.taxi_type = b.taxi_type
) t
WHERE sd > 0 AND abs(z) > 3
ORDER BY z DESC, trip_id
