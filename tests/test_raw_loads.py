"""Raw loads: replacement per file, withdrawn files, idempotent reloads, refusals.

The deliveries and rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from tripmart.schemas import YELLOW_SOURCE_COLUMNS
from tripmart.sources.raw import RefusedDeliveryError, load_month_raw, read_raw, reload_source_file

F1 = "landing/f/yellow/yellow_tripdata_2025-01.parquet"
F2 = "landing/f/yellow/yellow_tripdata_2025-02.parquet"


def _trips(spark, rows):
    types = {"VendorID": "int", "tpep_pickup_datetime": "timestamp_ntz", "tpep_dropoff_datetime": "timestamp_ntz",
             "store_and_fwd_flag": "string", "PULocationID": "int", "DOLocationID": "int", "payment_type": "bigint"}
    schema = ", ".join(f"{c} {types.get(c, 'double')}" for c in YELLOW_SOURCE_COLUMNS) + ", source_file string, delivery_id bigint"
    t = dt.datetime(2025, 1, 5, 10)
    return spark.createDataFrame(
        [tuple([1, t, t] + [1.0] * 3 + ["N", 1, 2, 1] + [1.0] * 10) + (f, d) for f, d in rows], schema
    )


def _deliveries(spark, rows):
    cols = list(YELLOW_SOURCE_COLUMNS)
    return spark.createDataFrame(
        [(d, f, dt.datetime(2025, 2, 1) + dt.timedelta(days=k), cols if ok else cols[:-1], ["double"] * (len(cols) - (0 if ok else 1)))
         for k, (d, f, ok) in enumerate(rows)],
        "delivery_id bigint, source_file string, delivered_at timestamp_ntz, column_names array<string>, column_types array<string>",
    )


def test_reload_replaces_and_withdrawal_empties(spark, tmp_path):
    trips = _trips(spark, [(F1, 1), (F1, 1), (F2, 2), (F1, 3)])
    deliveries = _deliveries(spark, [(1, F1, True), (2, F2, True), (3, F1, True), (4, F2, True), (5, F1, False)])
    root = str(tmp_path / "raw")
    counts = {r["source_file"]: r["rows_loaded"] for r in load_month_raw(spark, trips, deliveries, root, "yellow").collect()}
    # F1's latest accepted delivery is 3 (one row); F2's latest is 4, which has no rows.
    assert counts == {F1: 1, F2: 0}
    assert read_raw(spark, root, "yellow").count() == 1
    first = reload_source_file(spark, trips, deliveries, root, 1).collect()
    again = reload_source_file(spark, trips, deliveries, root, 1).collect()
    assert first == again and first[0]["rows_loaded"] == 2
    assert read_raw(spark, root, "yellow").count() == 2
    with pytest.raises(RefusedDeliveryError):
        reload_source_file(spark, trips, deliveries, root, 5)
    assert read_raw(spark, root, "yellow").count() == 2


def test_file_with_only_refused_deliveries_raises(spark, tmp_path):
    trips = _trips(spark, [(F1, 1)])
    deliveries = _deliveries(spark, [(1, F1, False)])
    with pytest.raises(RefusedDeliveryError):
        load_month_raw(spark, trips, deliveries, str(tmp_path / "raw"), "yellow")
