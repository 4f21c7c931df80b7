-- uses: monthly_market
SELECT month, avg_fare, avg_distance, cbd_share_pct,
    (last_value(avg_fare) OVER w / first_value(avg_fare) OVER w - 1) * 100 AS fare_change_pct,
    last_value(cbd_share_pct) OVER w - first_value(cbd_share_pct) OVER w AS cbd_change_pts
FROM (
    SELECT month, avg_fare, avg_distance, CAST(cbd_trips AS DOUBLE) / CAST(trips AS DOUBLE) * 100 AS cbd_share_pct
    FROM monthly_market WHERE taxi_type = 'yellow'
) m
WINDOW w AS (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
