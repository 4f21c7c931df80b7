-- uses: monthly_market
SELECT taxi_type, trips, CAST(trips AS DOUBLE) / CAST(sum(trips) OVER () AS DOUBLE) * 100 AS share_pct
FROM (SELECT taxi_type, CAST(sum(trips) AS BIGINT) AS trips FROM monthly_market GROUP BY 1) s
