-- uses: demand_heatmap
SELECT kind, pickup_hour, trips FROM (
    SELECT 'peak' AS kind, pickup_hour, trips, row_number() OVER (ORDER BY trips DESC, pickup_hour) AS rn FROM (
        SELECT pickup_hour, CAST(sum(trips) AS BIGINT) AS trips FROM demand_heatmap GROUP BY 1) h
    UNION ALL
    SELECT 'trough' AS kind, pickup_hour, trips, row_number() OVER (ORDER BY trips ASC, pickup_hour) AS rn FROM (
        SELECT pickup_hour, CAST(sum(trips) AS BIGINT) AS trips FROM demand_heatmap GROUP BY 1) h
) r WHERE rn = 1
