-- uses: stg_yellow_trips, stg_green_trips
SELECT * FROM stg_yellow_trips
UNION ALL
SELECT * FROM stg_green_trips
