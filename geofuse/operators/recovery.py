"""Second chance for lookups that matched nothing because their address text is damaged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geofuse.functions.ipaddr import DAMAGED_RE, with_ipv6_hex, with_repaired_ip
from geofuse.operators import match as M
from geofuse.sources.store import kept

RECOVERED_COLUMNS = ["row_id", "ip_address", "repaired_ip", "event_ts", "build_dt", "start_ip", "end_ip", "tier", "enc_location_id"]


def recover_lookups(lookups: DataFrame, builds: DataFrame, build_dates: DataFrame) -> DataFrame:
    """Matches that lookups without any match gain once their address text is repaired; one row per match.

    Only addresses that the repair changes are matched again, each once a day however many lookups have it.
    """
    keys = M.lookup_keys(lookups)
    damaged = keys.filter(F.col("event_date").isNotNull() & F.col("ip_address").rlike(DAMAGED_RE))
    fixed = kept(with_repaired_ip(damaged, "ip_address", "repaired_ip"), "repaired-keys").filter("repaired_ip <> ip_address")
    # Of these, only IPv4-mapped addresses can have matched as they were.
    before = M.all_matches(fixed, builds, build_dates, "ip_build").select(*M.KEY).distinct()
    fixed = fixed.join(before, M.KEY, "left_anti").drop("_v6")

    again = fixed.groupBy(F.col("repaired_ip").alias("ip_address"), "event_date").agg(F.sum("n").alias("n"))
    again = kept(with_ipv6_hex(again, "ip_address", "_v6"), "keys-to-match-again")
    gained = M.all_matches(again, builds, build_dates, "ip_build").drop("n").withColumnRenamed("ip_address", "repaired_ip")
    return M.expand(lookups, fixed.join(gained, ["repaired_ip", "event_date"]), keys).select(*RECOVERED_COLUMNS)
