-- uses: fact_trips, dim_zone
SELECT trip_id, pu_location_id FROM fact_trips
WHERE pu_location_id IS NOT NULL AND pu_location_id NOT IN (SELECT location_id FROM dim_zone WHERE location_id IS NOT NULL)
