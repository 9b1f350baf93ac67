"""Jobs, logs and key rotation on small tables that are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from geofuse.functions import codecs as C
from geofuse.plans import publish
from geofuse.session import fresh_dir
from geofuse.sources import store
from geofuse.sources.tables import DICTIONARY_COLUMNS

KEY, OTHER = bytes(range(16)), bytes(range(16, 32))
GUID = "11111111-1111-1111-1111-111111111111"
DAY, NOW = dt.date(2026, 1, 5), dt.datetime(2026, 1, 20, 3, 4, 5)


@pytest.fixture
def tables(spark):
    """Two lookups, one of which lies in two ranges, and a dictionary whose ids aren't encrypted."""
    given = {"build_dt": DAY, "start_ip": "10.0.0.0", "end_ip": "10.0.0.255", "tier": "T1", "city": "Here", "enc_location_id": "first"}
    ranges = [given, given | {"end_ip": "10.0.0.9", "tier": None, "city": None, "enc_location_id": "second"}]
    types = {"build_dt": "date", "horizontal_accuracy": "bigint"}
    builds = spark.createDataFrame([tuple(r.get(c) for c in DICTIONARY_COLUMNS) for r in ranges], ", ".join(f"{c} {types.get(c, 'string')}" for c in DICTIONARY_COLUMNS))
    dates = spark.createDataFrame([(DAY, DAY, dt.date(2026, 1, 11))], "build_dt date, start_dt date, end_dt date")
    seen = spark.createDataFrame([(1, "10.0.0.7", dt.datetime(2026, 1, 6)), (2, "10.0.1.7", dt.datetime(2026, 1, 6))], "row_id bigint, ip_address string, event_ts timestamp_ntz")
    return seen, builds, dates


def config(spark, selected="7", **flags):
    """Settings with a made-up licence of two keys, of which the second has expired."""
    entry = {"api_key_id": "7", "status": "ACTIVE", "namespace_guid": GUID, "allow_encrypt": True, "allow_decrypt": True, "allow_tx": True, "allow_geo": True}
    licence = {"license": {"client_id": 5}, "access": [entry | flags, entry | {"api_key_id": "8", "status": "EXPIRED"}]}
    columns = {"tx_token": ("encrypt", "allow_tx"), "stable_id": ("both", "allow_tx"), "city": ("both", "allow_geo")}
    rows = [("cached_license", json.dumps(licence), True), ("selected_api_key_id", selected, True), ("log_retention_days", "7", True)]
    rows += [(f"output_col.{c}", json.dumps({"operation": o, "requires_entitlement": f}), True) for c, (o, f) in columns.items()]
    return spark.createDataFrame(rows, "config_key string, config_value string, is_active boolean")


def readable(text):
    """A codec for tests that hides nothing."""
    return C.Codec(
        open_id=lambda stored: F.concat(F.lit(text), stored),
        make_token=lambda plain, seconds, client: F.concat_ws("/", plain, seconds, client),
        open_token=lambda token: F.struct(
            F.get(F.split(token, "/"), 0).alias("location_id"), F.get(F.split(token, "/"), 1).try_cast("bigint").alias("timestamp"), F.get(F.split(token, "/"), 2).try_cast("bigint").alias("enc_client_id")
        ),
        stable_id=lambda plain, namespace, decoder, encoder, tier: F.concat_ws("|", tier, decoder, encoder, plain),
    )


def test_a_stopped_rotation_goes_on_where_it_was(spark, monkeypatch):
    root, builds = fresh_dir(spark, "test-rotation"), [DAY + dt.timedelta(days=7 * n) for n in range(5)]
    rows = spark.createDataFrame([(b, f"{b}-{n}") for b in builds for n in range(3)], "build_dt date, plain string")
    stored = rows.withColumn("enc_location_id", F.when(F.col("plain").endswith("-2"), F.col("plain")).otherwise(C.encrypt_id("plain", KEY)))
    store.replace(stored, root, "ranges", ["build_dt"])

    def opened(key):
        found = store.read(spark, root, "ranges").select("plain", C.decrypt_id("enc_location_id", key).alias("p"), "enc_location_id").collect()
        assert len(found) == 15 and all(r.enc_location_id == r.plain for r in found if r.plain.endswith("-2"))
        return sum(r.p == r.plain for r in found)

    rotated, write = [], store.replace_partition

    def stops_at_the_third(df, path, column, value):
        if len(rotated) == 2:
            raise RuntimeError("stopped")
        rotated.append(value)
        return write(df, path, column, value)

    monkeypatch.setattr(store, "replace_partition", stops_at_the_third)
    with pytest.raises(RuntimeError):
        publish.rotate_dictionary(spark, root, "ranges", KEY, OTHER, "2026-02", at_once=1)
    assert (opened(KEY), opened(OTHER)) == (10, 0)

    monkeypatch.setattr(store, "replace_partition", lambda df, path, column, value: rotated.append(value) or write(df, path, column, value))
    for _ in range(2):  # a third call has nothing left to do
        publish.rotate_dictionary(spark, root, "ranges", KEY, OTHER, "2026-02", at_once=1)
    assert (opened(KEY), opened(OTHER)) == (0, 10) and sorted(rotated) == builds
