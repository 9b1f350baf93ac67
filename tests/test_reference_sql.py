"""Spark queries against plain reference SQL run by DuckDB on the same sf0.01 tables."""

from __future__ import annotations

import pytest

from compare import assert_same_bag, duck_bag, spark_bag
from geofuse.plans import admin, enrichment, reporting
from geofuse.plans import reference_sql as R

CASES = [
    ("match_ipv4", enrichment.match_ipv4, R.MATCH_IPV4_SQL),
    ("match_ipv4_ranges", enrichment.match_ipv4_ranges, R.MATCH_IPV4_SQL),
    ("match_ipv6_cascade", enrichment.match_ipv6_cascade, R.MATCH_IPV6_CASCADE_SQL),
    ("match_ipv6_by_build", enrichment.match_ipv6_by_build, R.MATCH_IPV6_BY_BUILD_SQL),
    ("match_all", enrichment.match_all, R.MATCH_ALL_SQL),
    ("tier_hits", reporting.tier_hits, R.TIER_HITS_SQL),
    ("job_counts", reporting.job_counts, R.JOB_COUNTS_SQL),
    ("unmatched_rows", enrichment.unmatched_rows, R.UNMATCHED_ROWS_SQL),
    ("join_build_date", enrichment.join_build_date, R.JOIN_BUILD_DATE_SQL),
    ("relevant_builds", enrichment.relevant_builds, R.RELEVANT_BUILDS_SQL),
    ("ip_family", enrichment.ip_family, R.IP_FAMILY_SQL),
    ("ipv6_hex", enrichment.ipv6_hex, R.IPV6_HEX_SQL),
    ("ts_normalize", enrichment.ts_normalize, R.TS_NORMALIZE_SQL),
    ("ts_to_date", enrichment.ts_to_date, R.TS_TO_DATE_SQL),
    ("v6_dictionary", enrichment.v6_dictionary, R.V6_DICTIONARY_SQL),
    ("prefix_level", enrichment.prefix_level, R.PREFIX_LEVEL_SQL),
    ("explode_ipv4", enrichment.explode_ipv4, R.EXPLODE_IPV4_SQL),
    ("dictionary_span", enrichment.dictionary_span, R.DICTIONARY_SPAN_SQL),
    ("table_counts", enrichment.table_counts, R.TABLE_COUNTS_SQL),
    ("sample_rows", enrichment.sample_rows, R.SAMPLE_ROWS_SQL),
    ("validate_ip", reporting.validate_ip, R.VALIDATE_IP_SQL),
    ("validate_ts", reporting.validate_ts, R.VALIDATE_TS_SQL),
    ("hot_ips", reporting.hot_ips, R.HOT_IPS_SQL),
    ("config_lookup", admin.config_lookup, R.CONFIG_LOOKUP_SQL),
    ("job_history", admin.job_history, R.JOB_HISTORY_SQL),
    ("recent_jobs", admin.recent_jobs, R.RECENT_JOBS_SQL),
    ("usage_report", admin.usage_report, R.USAGE_REPORT_SQL),
    ("bench_throughput", admin.bench_throughput, R.BENCH_THROUGHPUT_SQL),
    ("bench_speedup", admin.bench_speedup, R.BENCH_SPEEDUP_SQL),
    ("latest_run_per_approach", admin.latest_run_per_approach, R.LATEST_RUN_PER_APPROACH_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference(spark, duck, sf01, name, query, sql):
    df = query(spark, sf01)
    assert_same_bag(spark_bag(df), duck_bag(duck, sql, df.columns), name)


def test_ordered_results_keep_order(spark, duck, sf01):
    got = [tuple(r) for r in admin.job_history(spark, sf01).collect()]
    want = duck.sql(R.JOB_HISTORY_SQL).fetchall()
    assert [r[0] for r in got] == [r[0] for r in want]
