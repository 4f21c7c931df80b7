SELECT
    CAST(LocationID AS INTEGER) AS location_id,
    CAST(Borough AS VARCHAR) AS borough,
    CAST(Zone AS VARCHAR) AS zone,
    CAST(service_zone AS VARCHAR) AS service_zone
FROM taxi_zones
