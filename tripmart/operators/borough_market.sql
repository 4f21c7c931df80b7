-- uses: agg_daily_zone
SELECT taxi_type, borough, trips, revenue, avg_fare,
    CASE WHEN taxi_type = 'yellow' THEN CAST(row_number() OVER (PARTITION BY taxi_type ORDER BY trips DESC, borough) AS INTEGER) END AS rank_by_trips,
    CASE WHEN taxi_type = 'yellow' THEN CAST(row_number() OVER (PARTITION BY taxi_type ORDER BY avg_fare DESC, borough) AS INTEGER) END AS rank_by_fare
FROM (
    SELECT taxi_type, borough, CAST(sum(trip_count) AS BIGINT) AS trips, CAST(sum(total_revenue) AS DECIMAL(20,2)) AS revenue,
           CAST(sum(total_revenue) AS DOUBLE) / CAST(sum(trip_count) AS DOUBLE) AS avg_fare
    FROM agg_daily_zone
    WHERE pickup_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31' AND borough IS NOT NULL
    GROUP BY 1, 2
) b
