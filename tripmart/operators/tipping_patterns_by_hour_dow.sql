-- uses: fact_trips, dim_date
SELECT
    taxi_type, day_of_week, pickup_hour, trip_count,
    CAST(round(CAST(CAST(a AS VARCHAR) AS DECIMAL(38,12)), 2) AS DOUBLE) AS avg_tip_pct,
    CAST(round(CAST(CAST(b AS VARCHAR) AS DECIMAL(38,12)), 2) AS DOUBLE) AS taxi_type_avg_tip_pct,
    CAST(round(CAST(CAST(a - b AS VARCHAR) AS DECIMAL(38,12)), 2) AS DOUBLE) AS tip_pct_vs_avg,
    CAST(rank() OVER (PARTITION BY taxi_type ORDER BY a DESC NULLS FIRST) AS INTEGER) AS tip_rank_within_taxi_type
FROM (
    SELECT *, avg(a) OVER (PARTITION BY taxi_type) AS b
    FROM (
        SELECT f.taxi_type, d.day_of_week, f.pickup_hour, CAST(count(*) AS BIGINT) AS trip_count,
               CAST(sum(f.tip_pct) AS DOUBLE) / nullif(count(f.tip_pct), 0) AS a
        FROM fact_trips f JOIN dim_date d ON d.date_day = f.pickup_date
        WHERE f.payment_type = 1
        GROUP BY 1, 2, 3
    ) c
) t
