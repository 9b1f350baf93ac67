"""One encrypt run for the lookups of many clients, each under its own stored licence.

Lookups are matched together, whoever sent them. Licences are joined to the matches as columns, so each row
is encoded with its client's key and ids. Neither the output nor any log holds a key or secret.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geofuse.functions.codecs import Codec, from_b64url
from geofuse.functions.timeconv import epoch_seconds_from_ntz
from geofuse.operators import entitlements as E
from geofuse.operators import match as M
from geofuse.operators.skew import bounded_broadcast
from geofuse.plans.jobs import output_table_name
from geofuse.sources import logs, store

PLACE = ["country", "region_name", "city"]
#: Output columns, and the flag that each one needs.
NEEDS = {"tx_token": "allow_tx", "stable_id": "allow_stable", **dict.fromkeys(PLACE, "allow_geo_context")}


def client_grants(responses: DataFrame) -> DataFrame:
    """What each client's newest licence allows: refusal (null if it may encrypt), flags, namespace_guid and scheme_key."""
    newest = E.latest_license_per_client(responses).select("client_id", "response_id", "fetched_at")
    bodies = responses.filter("http_status = 200").join(newest, ["client_id", "response_id", "fetched_at"]).groupBy("client_id").agg(F.max("body").alias("body"))
    all_clients = responses.select("client_id").distinct().join(bodies, "client_id", "left")
    read = all_clients.withColumn("_doc", E.parse("body")).withColumn("_entry", E.first_active_entry(F.col("_doc")))
    key = from_b64url(F.try_variant_get("_doc", "$.secrets.scheme_secret", "string"))
    refusal = F.when(F.isnull("body"), "no valid licence").when(F.isnull("_entry"), "no active key").when(~E.entry_flag(F.col("_entry"), "allow_encrypt"), "the active key does not allow encrypt")
    return read.select(
        "client_id",
        refusal.alias("refusal"),
        *(E.entry_flag(F.col("_entry"), flag).alias(flag) for flag in sorted(set(NEEDS.values()))),
        F.try_variant_get("_entry", "$.namespace_guid", "string").alias("namespace_guid"),
        F.when(F.octet_length(key).isin(16, 24, 32), key).alias("scheme_key"),
    )


def encrypt_for_clients(
    lookups: DataFrame, builds: DataFrame, build_dates: DataFrame, responses: DataFrame, codec: Callable[[Column], Codec], root: str, now: dt.datetime
) -> DataFrame:
    """Enrich lookups that carry a client_id, write the output table, and log a run for each client.

    codec: makes the codec for a column of scheme keys. A client without a licence that allows it gets no rows and
    a FAILED record with the reason. Columns that a licence doesn't include are null.
    """
    spark, name = lookups.sparkSession, output_table_name("ENCRYPT", now)
    grants = client_grants(responses)
    allowed = bounded_broadcast(grants.filter("refusal IS NULL").drop("refusal"))
    own = lookups.select("client_id", "row_id", "ip_address", "event_ts")
    served = own.join(allowed.select("client_id"), "client_id", "left_semi")
    keys = M.lookup_keys(served)
    found = M.expand(served, M.all_matches(keys, builds, build_dates, "ip_build"), keys).join(allowed, "client_id")

    use, client = codec(F.col("scheme_key")), F.col("client_id")
    plain = use.open_id(F.col("enc_location_id"))
    made = {
        "tx_token": use.make_token(plain, epoch_seconds_from_ntz("event_ts"), client),
        "stable_id": use.stable_id(plain, F.col("namespace_guid"), client, client, F.coalesce("tier", F.lit("T0"))),
        **{c: F.col(c) for c in PLACE},
    }
    store.replace(found.select("client_id", "row_id", *(F.when(F.col(flag), made[c]).alias(c) for c, flag in NEEDS.items())), root, name)
    output = store.read(spark, root, name)

    rows_in, rows_out = (df.groupBy("client_id").agg(F.count(F.lit(1)).alias(n)) for df, n in ((own, "rows_in"), (output, "rows_out")))
    runs = grants.join(rows_in, "client_id", "left").join(rows_out, "client_id", "left")
    ran, columns = F.isnull("refusal"), F.array_compact(F.array(*(F.when(F.col(flag), F.lit(c)) for c, flag in NEEDS.items())))
    sent = F.when(ran, F.coalesce("rows_out", F.lit(0)))
    runs = runs.select(
        F.expr("uuid()").alias("job_id"), F.lit("ENCRYPT").alias("operation"), F.lit(now.isoformat(sep=" ")).cast("timestamp_ntz").alias("run_dt"),
        F.coalesce("rows_in", F.lit(0)).alias("rows_in"), sent.alias("rows_matched"), sent.alias("rows_out"), F.lit(None).cast("decimal(10,2)").alias("runtime_s"),
        F.when(ran, "SUCCESS").otherwise("FAILED").alias("status"), F.concat(F.lit("client "), client, F.lit(": "), "refusal").alias("error_msg"),
        F.concat(F.lit("client "), client).alias("input_table"), F.when(ran, name).alias("output_table"), F.lit(None).cast("string").alias("warehouse"),
        F.when(ran, F.to_json(columns)).alias("output_cols"),
    )
    logs.append(runs, root, "job_log")
    return output
