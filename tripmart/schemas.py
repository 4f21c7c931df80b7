"""Column layouts of the delivered trip files and of the raw table.

The expected source columns are the header a monthly file must carry, in file
order and with exact case.  A file whose header lacks any of them is refused.
"""

from __future__ import annotations

FLEETS = ("yellow", "green")

# Source header of a yellow trip file, in file order.
YELLOW_SOURCE_COLUMNS = (
    "VendorID",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "RatecodeID",
    "store_and_fwd_flag",
    "PULocationID",
    "DOLocationID",
    "payment_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "Airport_fee",
    "cbd_congestion_fee",
)

# Source header of a green trip file, in file order.
GREEN_SOURCE_COLUMNS = (
    "VendorID",
    "lpep_pickup_datetime",
    "lpep_dropoff_datetime",
    "store_and_fwd_flag",
    "RatecodeID",
    "PULocationID",
    "DOLocationID",
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "ehail_fee",
    "improvement_surcharge",
    "total_amount",
    "payment_type",
    "trip_type",
    "congestion_surcharge",
    "cbd_congestion_fee",
)

SOURCE_COLUMNS = {"yellow": YELLOW_SOURCE_COLUMNS, "green": GREEN_SOURCE_COLUMNS}

# Source column renamed on load; columns not listed keep their name.
RAW_RENAMES = {
    "VendorID": "vendor_id",
    "RatecodeID": "rate_code_id",
    "PULocationID": "pu_location_id",
    "DOLocationID": "do_location_id",
    "Airport_fee": "airport_fee",
}

# Raw type of every loaded column (after renaming).  Integer ids stay int,
# every measure and nullable code is a double, flags and names are text.
RAW_TYPES = {
    "vendor_id": "int",
    "tpep_pickup_datetime": "timestamp_ntz",
    "tpep_dropoff_datetime": "timestamp_ntz",
    "lpep_pickup_datetime": "timestamp_ntz",
    "lpep_dropoff_datetime": "timestamp_ntz",
    "passenger_count": "double",
    "trip_distance": "double",
    "rate_code_id": "double",
    "store_and_fwd_flag": "string",
    "pu_location_id": "int",
    "do_location_id": "int",
    "payment_type": "double",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
    "congestion_surcharge": "double",
    "airport_fee": "double",
    "cbd_congestion_fee": "double",
    "ehail_fee": "double",
    "trip_type": "double",
}

RAW_LINEAGE_COLUMNS = ("_source_file", "_loaded_at")


def raw_columns(fleet: str) -> list[str]:
    """Raw table columns of a fleet, in source order, lineage last."""
    return [RAW_RENAMES.get(c, c) for c in SOURCE_COLUMNS[fleet]] + list(RAW_LINEAGE_COLUMNS)


# The 24 staged columns shared by both fleets, in order.
STAGED_COLUMNS = (
    "taxi_type",
    "vendor_id",
    "pickup_datetime",
    "dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "rate_code_id",
    "store_and_fwd_flag",
    "pu_location_id",
    "do_location_id",
    "payment_type",
    "trip_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "airport_fee",
    "ehail_fee",
    "cbd_congestion_fee",
    "source_file",
)

MONEY_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "airport_fee",
    "ehail_fee",
    "cbd_congestion_fee",
)

# Quality rules in the order their failures are listed on a rejected trip:
# (flag column, reason recorded when the flag is false).
QUALITY_RULES = (
    ("is_valid_fare", "invalid_fare"),
    ("is_valid_distance", "invalid_distance"),
    ("is_valid_passenger_count", "invalid_passenger_count"),
    ("is_valid_duration", "invalid_duration"),
    ("is_known_zone", "unknown_zone"),
    ("is_valid_pickup_year", "invalid_pickup_year"),
)

# Columns of the trip fact table, in order.
FACT_COLUMNS = (
    "trip_id",
    "taxi_type",
    "vendor_id",
    "pickup_datetime",
    "dropoff_datetime",
    "pickup_date",
    "pickup_hour",
    "pu_location_id",
    "do_location_id",
    "passenger_count",
    "trip_distance",
    "trip_duration_minutes",
    "payment_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tip_pct",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
    "cbd_congestion_fee",
    "total_amount",
    "is_cbd_trip",
)

# Fields hashed, in this order, into the trip surrogate key.
TRIP_KEY_FIELDS = (
    "taxi_type",
    "source_file",
    "pickup_datetime",
    "dropoff_datetime",
    "pu_location_id",
    "do_location_id",
    "vendor_id",
    "fare_amount",
    "trip_distance",
)

# Text standing in for a null field inside the surrogate key.
KEY_NULL_SENTINEL = "_dbt_utils_surrogate_key_null_"

# Payment type labels of the payment mix report; other codes stay unlabelled.
PAYMENT_LABELS = {1: "Credit card", 2: "Cash", 3: "No charge", 4: "Dispute", 5: "Unknown"}

# Type each source column is read as, whatever physical type a file used.
SOURCE_TYPES = {
    "VendorID": "int",
    "tpep_pickup_datetime": "timestamp_ntz",
    "tpep_dropoff_datetime": "timestamp_ntz",
    "lpep_pickup_datetime": "timestamp_ntz",
    "lpep_dropoff_datetime": "timestamp_ntz",
    "passenger_count": "double",
    "trip_distance": "double",
    "RatecodeID": "double",
    "store_and_fwd_flag": "string",
    "PULocationID": "int",
    "DOLocationID": "int",
    "payment_type": "double",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
    "congestion_surcharge": "double",
    "Airport_fee": "double",
    "cbd_congestion_fee": "double",
    "ehail_fee": "double",
    "trip_type": "double",
}
