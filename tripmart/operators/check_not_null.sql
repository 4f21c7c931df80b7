-- uses: stg_yellow_trips
SELECT * FROM stg_yellow_trips WHERE pickup_datetime IS NULL
