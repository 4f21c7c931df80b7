-- uses: tip_cube
SELECT borough, CAST(sum(trips) AS BIGINT) AS trips,
    sum(avg_tip_pct * trips) FILTER (WHERE avg_tip_pct IS NOT NULL)
        / CAST(sum(trips) FILTER (WHERE avg_tip_pct IS NOT NULL) AS DOUBLE) AS avg_tip_pct
FROM tip_cube WHERE taxi_type = 'yellow' AND borough IS NOT NULL
GROUP BY 1 ORDER BY trips DESC, borough
