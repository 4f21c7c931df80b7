-- uses: quality_flags, rejected_trips, fact_trips, agg_daily_zone, agg_hourly_demand
SELECT taxi_type, raw_rows, valid_rows, rejected_rows, fact_rows, valid_rows - fact_rows AS duplicate_rows,
    daily_mart_trips, hourly_mart_trips,
    raw_rows = valid_rows + rejected_rows AND daily_mart_trips = fact_rows AND hourly_mart_trips = fact_rows AS balanced
FROM (
    SELECT q.taxi_type,
        CAST(q.raw_rows AS BIGINT) AS raw_rows, CAST(q.valid_rows AS BIGINT) AS valid_rows,
        CAST(coalesce(r.n, 0) AS BIGINT) AS rejected_rows, CAST(coalesce(f.n, 0) AS BIGINT) AS fact_rows,
        CAST(coalesce(d.n, 0) AS BIGINT) AS daily_mart_trips, CAST(coalesce(h.n, 0) AS BIGINT) AS hourly_mart_trips
    FROM (SELECT taxi_type, count(*) AS raw_rows, count(*) FILTER (WHERE is_valid_trip) AS valid_rows FROM quality_flags GROUP BY 1) q
    LEFT JOIN (SELECT taxi_type, count(*) AS n FROM rejected_trips GROUP BY 1) r USING (taxi_type)
    LEFT JOIN (SELECT taxi_type, count(*) AS n FROM fact_trips GROUP BY 1) f USING (taxi_type)
    LEFT JOIN (SELECT taxi_type, sum(trip_count) AS n FROM agg_daily_zone GROUP BY 1) d USING (taxi_type)
    LEFT JOIN (SELECT taxi_type, sum(trip_count) AS n FROM agg_hourly_demand GROUP BY 1) h USING (taxi_type)
) c
