-- uses: fact_trips, dim_zone, tip_by_borough
SELECT z.borough, z.zero_tip_trips, z.card_trips,
    CAST(z.zero_tip_trips AS DOUBLE) / CAST(z.card_trips AS DOUBLE) * 100 AS zero_tip_pct,
    b.trips, b.avg_tip_pct
FROM (
    SELECT d.borough, CAST(count(*) FILTER (WHERE f.tip_amount = 0) AS BIGINT) AS zero_tip_trips,
           CAST(count(*) AS BIGINT) AS card_trips
    FROM fact_trips f JOIN dim_zone d ON d.location_id = f.pu_location_id
    WHERE f.taxi_type = 'yellow' AND f.payment_type = 1 AND f.pickup_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
    GROUP BY 1
) z JOIN tip_by_borough b ON b.borough = z.borough
