-- uses: tip_cube
SELECT month, taxi_type, avg_tip_pct,
    first_value(avg_tip_pct) OVER w AS first_month_pct,
    last_value(avg_tip_pct) OVER w AS last_month_pct
FROM (
    SELECT month, taxi_type,
        sum(avg_tip_pct * trips) FILTER (WHERE avg_tip_pct IS NOT NULL)
            / CAST(sum(trips) FILTER (WHERE avg_tip_pct IS NOT NULL) AS DOUBLE) AS avg_tip_pct
    FROM tip_cube GROUP BY 1, 2
) m
WINDOW w AS (PARTITION BY taxi_type ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
