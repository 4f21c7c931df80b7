-- uses: tip_cube
SELECT pickup_hour, taxi_type, avg_tip_pct,
    coalesce(taxi_type = 'yellow' AND pickup_hour = (
        SELECT pickup_hour FROM (
            SELECT pickup_hour, sum(avg_tip_pct * trips) FILTER (WHERE avg_tip_pct IS NOT NULL)
                / CAST(sum(trips) FILTER (WHERE avg_tip_pct IS NOT NULL) AS DOUBLE) AS v
            FROM tip_cube WHERE taxi_type = 'yellow' GROUP BY 1) y
        WHERE v IS NOT NULL ORDER BY v ASC, pickup_hour LIMIT 1), false) AS is_yellow_min,
    coalesce(taxi_type = 'yellow' AND pickup_hour = (
        SELECT pickup_hour FROM (
            SELECT pickup_hour, sum(avg_tip_pct * trips) FILTER (WHERE avg_tip_pct IS NOT NULL)
                / CAST(sum(trips) FILTER (WHERE avg_tip_pct IS NOT NULL) AS DOUBLE) AS v
            FROM tip_cube WHERE taxi_type = 'yellow' GROUP BY 1) y
        WHERE v IS NOT NULL ORDER BY v DESC, pickup_hour LIMIT 1), false) AS is_yellow_max
FROM (
    SELECT pickup_hour, taxi_type,
        sum(avg_tip_pct * trips) FILTER (WHERE avg_tip_pct IS NOT NULL)
            / CAST(sum(trips) FILTER (WHERE avg_tip_pct IS NOT NULL) AS DOUBLE) AS avg_tip_pct
    FROM tip_cube GROUP BY 1, 2
) h
