-- uses: fact_trips, dim_zone
SELECT f.taxi_type, CAST(dayofweek(f.pickup_date) AS INTEGER) AS day_of_week, f.pickup_hour, z.borough,
    CAST(month(f.pickup_date) AS INTEGER) AS month, CAST(count(*) AS BIGINT) AS trips,
    CAST(sum(f.tip_pct) AS DOUBLE) / nullif(count(f.tip_pct), 0) AS avg_tip_pct
FROM fact_trips f LEFT JOIN dim_zone z ON z.location_id = f.pu_location_id
WHERE f.payment_type = 1 AND f.pickup_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
GROUP BY 1, 2, 3, 4, 5
