-- uses: agg_daily_zone
SELECT
    month, location_id, borough, zone, trip_count, revenue, revenue_growth_pct,
    CAST(rank() OVER (PARTITION BY month ORDER BY revenue_growth_pct DESC NULLS LAST) AS INTEGER) AS growth_rank_in_month
FROM (
    SELECT
        *,
        CASE WHEN prev > 0 THEN
            CAST(CAST(sign(rc - pc) * ((abs(rc - pc) * 20000 + pc) // (2 * pc)) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(20,2))
        END AS revenue_growth_pct
    FROM (
        SELECT *, CAST(revenue * 100 AS HUGEINT) AS rc, CAST(prev * 100 AS HUGEINT) AS pc
        FROM (
            SELECT *, lag(revenue) OVER (PARTITION BY location_id ORDER BY month) AS prev
            FROM (
                SELECT CAST(date_trunc('month', pickup_date) AS DATE) AS month, location_id,
                       any_value(borough) AS borough, any_value(zone) AS zone,
                       CAST(sum(trip_count) AS BIGINT) AS trip_count,
                       CAST(sum(total_revenue) AS DECIMAL(20,2)) AS revenue
                FROM agg_daily_zone GROUP BY 1, 2
            ) m
        ) p
    ) c
) g
