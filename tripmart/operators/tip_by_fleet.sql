-- uses: tip_cube
SELECT taxi_type, CAST(sum(trips) AS BIGINT) AS trips,
    sum(avg_tip_pct * trips) FILTER (WHERE avg_tip_pct IS NOT NULL)
        / CAST(sum(trips) FILTER (WHERE avg_tip_pct IS NOT NULL) AS DOUBLE) AS avg_tip_pct
FROM tip_cube GROUP BY 1
