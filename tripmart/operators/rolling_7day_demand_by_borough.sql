-- uses: fact_trips, dim_zone
SELECT
    borough, pickup_date, trip_count,
    CAST(round(CAST(CAST(m AS VARCHAR) AS DECIMAL(38,12)), 1) AS DOUBLE) AS rolling_7day_avg_trips,
    trip_count - m AS deviation_from_rolling_avg
FROM (
    SELECT *, avg(trip_count) OVER (PARTITION BY borough ORDER BY pickup_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS m
    FROM (
        SELECT z.borough, f.pickup_date, CAST(count(*) AS BIGINT) AS trip_count
        FROM fact_trips f JOIN dim_zone z ON z.location_id = f.pu_location_id
        GROUP BY 1, 2
    ) d
) r
