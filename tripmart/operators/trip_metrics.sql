-- uses: union_trips
-- Duration, tip percent (exact half-away-from-zero on cents) and the CBD flag.
SELECT
    *,
    (epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 60000000.0 AS trip_duration_minutes,
    CASE WHEN fare_amount > 0 AND tip_amount IS NOT NULL THEN
        CAST(
            CAST(
                sign(CAST(tip_amount * 100 AS HUGEINT))
                * ((abs(CAST(tip_amount * 100 AS HUGEINT)) * 20000 + CAST(fare_amount * 100 AS HUGEINT))
                   // (2 * CAST(fare_amount * 100 AS HUGEINT)))
            AS DECIMAL(17,0)) * 0.01
        AS DECIMAL(17,2))
    END AS tip_pct,
    cbd_congestion_fee > 0 AS is_cbd_trip
FROM union_trips
