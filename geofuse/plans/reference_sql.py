"""Reference SQL (DuckDB dialect) stating what the matching and report queries return.

Each constant is one query over views named after the tables (ip_lookups, ip_builds,
build_dates, app_config, job_log, codec_timings). It is written the plain way: BETWEEN
joins, no bucketing, no key reduction, so it is an independent check of the Spark plans.
Shared pieces (IPv4/IPv6 parsing, served days) are CTE fragments joined into each query.
"""

from __future__ import annotations

# A canonical dotted quad: four decimal octets 0-255 without leading zeros.
_QUAD = r"((25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.){3}(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_QUAD_TAIL = r"^(.*:)((25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])){3})$"


def _num(c: str) -> str:
    return (
        f"(split_part({c},'.',1)::BIGINT*16777216 + split_part({c},'.',2)::BIGINT*65536"
        f" + split_part({c},'.',3)::BIGINT*256 + split_part({c},'.',4)::BIGINT)"
    )


DAYS_CTE = """days AS (
  SELECT build_dt, CAST(unnest(generate_series(start_dt, end_dt, INTERVAL 1 DAY)) AS DATE) AS d
  FROM build_dates WHERE start_dt <= end_dt)"""

V4_LOOKUPS_CTE = f"""lk4 AS (
  SELECT row_id, ip_address, event_ts, CAST(event_ts AS DATE) AS d, {_num('ip_address')} AS ipn
  FROM ip_lookups
  WHERE event_ts IS NOT NULL AND ip_address NOT LIKE '%:%' AND regexp_full_match(ip_address, '{_QUAD}'))"""

V4_RANGES_CTE = f"""r4 AS (
  SELECT * FROM (
    SELECT *, {_num('start_ip')} AS lo, {_num('end_ip')} AS hi FROM ip_builds
    WHERE start_ip NOT LIKE '%:%' AND regexp_full_match(start_ip, '{_QUAD}') AND regexp_full_match(end_ip, '{_QUAD}'))
  WHERE lo <= hi)"""

# IPv6 text to 32 upper-case hex digits, NULL when invalid: the '::' gap is filled with zero groups.
V6_LOOKUPS_CTE = f"""v6a AS (
  SELECT row_id, ip_address, event_ts, CAST(event_ts AS DATE) AS d,
         regexp_extract(ip_address, '{_QUAD_TAIL}', 1) AS head,
         regexp_extract(ip_address, '{_QUAD_TAIL}', 2) AS quad
  FROM ip_lookups WHERE ip_address LIKE '%:%'),
v6b AS (
  SELECT *, CASE WHEN quad <> '' THEN head
      || printf('%x', split_part(quad,'.',1)::INT*256 + split_part(quad,'.',2)::INT) || ':'
      || printf('%x', split_part(quad,'.',3)::INT*256 + split_part(quad,'.',4)::INT)
    ELSE ip_address END AS s FROM v6a),
v6c AS (SELECT *, string_split(s, '::') AS parts FROM v6b),
v6d AS (
  SELECT *,
    CASE WHEN parts[1] = '' THEN []::VARCHAR[] ELSE string_split(parts[1], ':') END AS lg,
    CASE WHEN len(parts) = 2 AND parts[2] <> '' THEN string_split(parts[2], ':') ELSE []::VARCHAR[] END AS rg
  FROM v6c),
v6e AS (
  SELECT *, CASE WHEN len(parts) = 2
      THEN list_concat(list_concat(lg, list_transform(range(greatest(8 - len(lg) - len(rg), 0)), lambda x: '0')), rg)
      ELSE lg END AS g
  FROM v6d),
lk6all AS (
  SELECT row_id, ip_address, event_ts, d,
    CASE WHEN position('%' IN ip_address) = 0 AND len(parts) <= 2
          AND (CASE WHEN len(parts) = 2 THEN len(lg) + len(rg) <= 7 ELSE len(lg) = 8 END)
          AND len(g) = 8
          AND list_bool_and(list_transform(g, lambda x: regexp_full_match(x, '[0-9A-Fa-f]{{1,4}}')))
         THEN upper(array_to_string(list_transform(g, lambda x: lpad(x, 4, '0')), '')) END AS h
  FROM v6e),
lk6 AS (SELECT * FROM lk6all WHERE h IS NOT NULL AND event_ts IS NOT NULL)"""

V6_RANGES_CTE = """r6 AS (
  SELECT *,
    CASE WHEN substr(lo,1,12) = substr(hi,1,12) THEN 12 WHEN substr(lo,1,10) = substr(hi,1,10) THEN 10
         WHEN substr(lo,1,8) = substr(hi,1,8) THEN 8 WHEN substr(lo,1,6) = substr(hi,1,6) THEN 6
         WHEN substr(lo,1,4) = substr(hi,1,4) THEN 4 ELSE 0 END AS lvl
  FROM (SELECT *, upper(start_ip_int_hex) AS lo, upper(end_ip_int_hex) AS hi FROM ip_builds
        WHERE start_ip LIKE '%:%' AND start_ip_int_hex IS NOT NULL AND end_ip_int_hex IS NOT NULL))"""

M4_CTE = """m4 AS (
  SELECT lk4.row_id, lk4.ip_address, lk4.event_ts, r4.build_dt, r4.start_ip, r4.end_ip, r4.tier, r4.enc_location_id,
         r4.country, r4.country_code, r4.region_name, r4.region_code, r4.city, r4.city_code, r4.postal_code,
         r4.horizontal_accuracy
  FROM lk4 JOIN days ON lk4.d = days.d JOIN r4 ON r4.build_dt = days.build_dt AND lk4.ipn BETWEEN r4.lo AND r4.hi)"""


def _m6_cte(partition: str) -> str:
    return f"""m6all AS (
  SELECT lk6.row_id, lk6.ip_address, lk6.event_ts, r6.build_dt, r6.start_ip, r6.end_ip, r6.tier, r6.enc_location_id,
         r6.country, r6.country_code, r6.region_name, r6.region_code, r6.city, r6.city_code, r6.postal_code,
         r6.horizontal_accuracy, r6.lvl
  FROM lk6 JOIN days ON lk6.d = days.d JOIN r6 ON r6.build_dt = days.build_dt AND lk6.h BETWEEN r6.lo AND r6.hi),
m6 AS (SELECT * FROM (SELECT *, max(lvl) OVER (PARTITION BY {partition}) AS best FROM m6all) WHERE lvl = best)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


_MATCH_COLS = "row_id, ip_address, event_ts, build_dt, start_ip, end_ip, tier, enc_location_id"
_ALL_COLS = (
    "row_id, ip_address, event_ts, build_dt, start_ip, end_ip, enc_location_id, tier, country, country_code, "
    "region_name, region_code, city, city_code, postal_code, horizontal_accuracy"
)

MATCH_IPV4_SQL = _with(DAYS_CTE, V4_LOOKUPS_CTE, V4_RANGES_CTE, M4_CTE) + f"SELECT {_MATCH_COLS} FROM m4"

MATCH_IPV6_CASCADE_SQL = (
    _with(DAYS_CTE, V6_LOOKUPS_CTE, V6_RANGES_CTE, _m6_cte("ip_address")) + f"SELECT {_MATCH_COLS}, lvl FROM m6"
)

MATCH_IPV6_BY_BUILD_SQL = (
    _with(DAYS_CTE, V6_LOOKUPS_CTE, V6_RANGES_CTE, _m6_cte("ip_address, build_dt"))
    + f"SELECT {_MATCH_COLS}, lvl FROM m6"
)

_ALL_CTES = (DAYS_CTE, V4_LOOKUPS_CTE, V4_RANGES_CTE, M4_CTE, V6_LOOKUPS_CTE, V6_RANGES_CTE, _m6_cte("ip_address"))

MATCH_ALL_SQL = _with(*_ALL_CTES) + f"SELECT {_ALL_COLS} FROM m4 UNION ALL SELECT {_ALL_COLS} FROM m6"

TIER_HITS_SQL = _with(*_ALL_CTES, f"ma AS (SELECT {_ALL_COLS} FROM m4 UNION ALL SELECT {_ALL_COLS} FROM m6)") + (
    "SELECT coalesce(tier, 'T0') AS tier, count(*) AS hits FROM ma GROUP BY 1"
)

JOB_COUNTS_SQL = _with(*_ALL_CTES, f"ma AS (SELECT {_ALL_COLS} FROM m4 UNION ALL SELECT {_ALL_COLS} FROM m6)") + (
    "SELECT (SELECT count(*) FROM ip_lookups) AS rows_in, (SELECT count(*) FROM ma) AS rows_matched, "
    "(SELECT count(*) FROM ma) AS rows_out, "
    "greatest((SELECT count(*) FROM ip_lookups) - (SELECT count(*) FROM ma), 0) AS unmatched"
)

UNMATCHED_ROWS_SQL = _with(
    *_ALL_CTES,
    f"ma AS (SELECT {_ALL_COLS} FROM m4 UNION ALL SELECT {_ALL_COLS} FROM m6)",
    # Row identity: lookups may repeat exactly, so rows are numbered before the anti-join.
    "lk AS (SELECT *, row_number() OVER () AS rn FROM ip_lookups)",
    "hit AS (SELECT DISTINCT row_id, ip_address, event_ts FROM ma)",
) + f"""SELECT lk.row_id, lk.ip_address, lk.event_ts,
  CASE WHEN lk.ip_address IS NULL THEN 'null_ip'
       WHEN lk.event_ts IS NULL THEN 'null_ts'
       WHEN (lk.ip_address LIKE '%:%' AND (SELECT h FROM lk6all x WHERE x.ip_address = lk.ip_address LIMIT 1) IS NULL)
         OR (lk.ip_address NOT LIKE '%:%' AND NOT regexp_full_match(lk.ip_address, '{_QUAD}')) THEN 'invalid'
       WHEN NOT EXISTS (SELECT 1 FROM days WHERE days.d = CAST(lk.event_ts AS DATE)) THEN 'no_build'
       ELSE 'no_range' END AS reason
FROM lk WHERE NOT EXISTS (
  SELECT 1 FROM hit WHERE hit.row_id = lk.row_id AND hit.ip_address = lk.ip_address AND hit.event_ts = lk.event_ts)"""

JOIN_BUILD_DATE_SQL = _with(DAYS_CTE) + (
    "SELECT l.row_id, l.event_ts, CAST(l.event_ts AS DATE) AS event_date, days.build_dt "
    "FROM ip_lookups l JOIN days ON CAST(l.event_ts AS DATE) = days.d"
)

RELEVANT_BUILDS_SQL = (
    "SELECT * FROM ip_builds b WHERE EXISTS (SELECT 1 FROM build_dates bd JOIN ip_lookups l "
    "ON CAST(l.event_ts AS DATE) BETWEEN bd.start_dt AND bd.end_dt WHERE bd.build_dt = b.build_dt)"
)

IP_FAMILY_SQL = (
    "SELECT row_id, ip_address, CASE WHEN ip_address IS NULL THEN NULL WHEN ip_address LIKE '%:%' THEN 'v6' "
    "ELSE 'v4' END AS family FROM ip_lookups"
)

IPV6_HEX_SQL = _with(V6_LOOKUPS_CTE) + "SELECT DISTINCT ip_address, h AS ip_hex FROM lk6all"

TS_NORMALIZE_SQL = (
    "SELECT row_id, CAST(floor(epoch_us(event_ts) / 1000000) AS BIGINT) AS ts_event, "
    "CAST(floor(client_ts_ms / 1000) AS BIGINT) AS ts_client FROM ip_lookups"
)

TS_TO_DATE_SQL = (
    "SELECT row_id, CAST(event_ts AS DATE) AS event_date, "
    "CAST(DATE '1970-01-01' + INTERVAL (CAST(floor(floor(client_ts_ms / 1000) / 86400) AS BIGINT)) DAY AS DATE) "
    "AS client_date FROM ip_lookups"
)

V6_DICTIONARY_SQL = "SELECT * FROM ip_builds WHERE start_ip LIKE '%:%'"

PREFIX_LEVEL_SQL = _with(V6_RANGES_CTE) + (
    "SELECT build_dt, lo AS start_hex, hi AS end_hex, lvl, substr(lo, 1, lvl) AS pfx FROM r6"
)

EXPLODE_IPV4_SQL = _with(V4_RANGES_CTE) + (
    "SELECT DISTINCT build_dt, "
    "concat_ws('.', (a // 16777216) % 256, (a // 65536) % 256, (a // 256) % 256, a % 256) AS ip_address, "
    "start_ip, end_ip FROM (SELECT build_dt, start_ip, end_ip, unnest(range(lo, hi + 1)) AS a FROM r4)"
)

DICTIONARY_SPAN_SQL = (
    "SELECT min(build_dt) AS min_build_dt, max(build_dt) AS max_build_dt, count(DISTINCT build_dt) AS build_count, "
    "count(*) FILTER (WHERE start_ip NOT LIKE '%:%') AS v4_ranges, "
    "count(*) FILTER (WHERE start_ip LIKE '%:%') AS v6_ranges FROM ip_builds"
)

TABLE_COUNTS_SQL = (
    "SELECT 'ip_builds' AS table_name, count(*) AS row_count FROM ip_builds UNION ALL "
    "SELECT 'ip_builds_v4', count(*) FILTER (WHERE start_ip NOT LIKE '%:%') FROM ip_builds UNION ALL "
    "SELECT 'ip_builds_v6', count(*) FILTER (WHERE start_ip LIKE '%:%') FROM ip_builds UNION ALL "
    "SELECT 'build_dates', count(*) FROM build_dates UNION ALL SELECT 'ip_lookups', count(*) FROM ip_lookups"
)

SAMPLE_ROWS_SQL = (
    "SELECT * FROM ip_lookups ORDER BY received_at NULLS FIRST, row_id NULLS FIRST, ip_address NULLS FIRST, "
    "event_ts NULLS FIRST, client_ts_ms NULLS FIRST, user_agent NULLS FIRST LIMIT 5"
)

VALIDATE_IP_SQL = (
    "SELECT count(*) FILTER (WHERE ip_address IS NULL) AS null_ip, "
    "count(*) FILTER (WHERE ip_address NOT LIKE '%:%' AND ip_address LIKE '%.%.%.%') AS cnt_v4, "
    "count(*) FILTER (WHERE ip_address LIKE '%:%') AS cnt_v6, "
    "count(*) FILTER (WHERE ip_address NOT LIKE '%:%' AND ip_address NOT LIKE '%.%.%.%') AS bad_ip FROM ip_lookups"
)

VALIDATE_TS_SQL = (
    "SELECT min(CAST(floor(epoch_us(event_ts) / 1000000) AS BIGINT)) AS ts_min, "
    "max(CAST(floor(epoch_us(event_ts) / 1000000) AS BIGINT)) AS ts_max, "
    "count(*) FILTER (WHERE event_ts IS NULL) AS null_ts, "
    "count(*) FILTER (WHERE floor(epoch_us(event_ts) / 1000000) < epoch(TIMESTAMP '2027-01-01 00:00:00' - INTERVAL 364 DAY)) "
    "AS stale_count FROM ip_lookups"
)

HOT_IPS_SQL = (
    "SELECT ip_address, count(*) AS lookups, count(*) / (SELECT count(*) FROM ip_lookups) AS fraction "
    "FROM ip_lookups WHERE ip_address IS NOT NULL GROUP BY ip_address "
    "HAVING count(*) >= 0.01 * (SELECT count(*) FROM ip_lookups)"
)

CONFIG_LOOKUP_SQL = (
    "SELECT config_key, config_value, is_active FROM app_config WHERE config_key IN "
    "('log_retention_days', 'namespace_guid', 'client_id', 'missing_key') OR starts_with(config_key, 'output_col.')"
)

JOB_HISTORY_SQL = (
    "SELECT job_id, operation, run_dt, rows_in, rows_out, runtime_s, status, error_msg, input_table, output_table "
    "FROM job_log WHERE operation = 'ENCRYPT' AND CAST(run_dt AS DATE) BETWEEN DATE '2026-03-01' AND DATE '2026-06-30' "
    "ORDER BY run_dt DESC, job_id ASC LIMIT 200"
)

RECENT_JOBS_SQL = (
    "SELECT job_id, operation, rows_out, status, run_dt FROM job_log ORDER BY run_dt DESC, job_id ASC LIMIT 5"
)

BENCH_THROUGHPUT_SQL = (
    "SELECT approach, warehouse_size, run_at, notes, CASE WHEN elapsed_s IS NULL OR elapsed_s = 0 THEN NULL "
    "ELSE round(rows_processed / elapsed_s / 1000, 1) END AS krows_per_s FROM codec_timings"
)

BENCH_SPEEDUP_SQL = (
    "WITH per AS (SELECT approach, count(*) AS runs, avg(elapsed_s) AS mean_elapsed_s FROM codec_timings "
    "WHERE elapsed_s > 0 AND rows_processed > 0 GROUP BY approach) "
    "SELECT approach, runs, mean_elapsed_s, (SELECT max(mean_elapsed_s) FROM per) / mean_elapsed_s AS speedup FROM per"
)

LATEST_RUN_PER_APPROACH_SQL = (
    "SELECT approach, warehouse_size, rows_processed, elapsed_s, notes, run_at FROM ("
    "SELECT *, row_number() OVER (PARTITION BY approach ORDER BY run_at DESC, elapsed_s DESC NULLS LAST) AS rn "
    "FROM codec_timings) WHERE rn = 1"
)

USAGE_REPORT_SQL = """
WITH jobs AS (SELECT DISTINCT * FROM job_log),
told AS (
  SELECT message->>'$.job_id' AS job_id, message->'$.tier_counts' AS counts,
    row_number() OVER (PARTITION BY message->>'$.job_id' ORDER BY logged_at DESC, log_id DESC) AS nth
  FROM (SELECT logged_at, log_id, message::JSON AS message FROM app_logs WHERE level = 'TELEMETRY' AND json_valid(message))),
tiers AS (SELECT job_id, counts, unnest(json_keys(counts)) AS tier FROM told WHERE nth = 1),
hits AS (
  SELECT job_id, sum(n) FILTER (tier IN ('T0', 'None')) AS t0, sum(n) FILTER (tier = 'T1') AS t1, sum(n) FILTER (tier = 'T2') AS t2,
    sum(n) FILTER (tier = 'T3') AS t3, sum(n) FILTER (tier NOT IN ('T0', 'None', 'T1', 'T2', 'T3')) AS other
  FROM (SELECT job_id, tier, CAST(counts->>tier AS BIGINT) AS n FROM tiers) GROUP BY job_id)
SELECT CAST(date_trunc('month', run_dt) AS DATE) AS month, operation, count(*) AS jobs, count(*) FILTER (status = 'FAILED') AS failed,
  coalesce(sum(rows_in) FILTER (status = 'SUCCESS'), 0)::BIGINT AS rows_in, coalesce(sum(rows_matched) FILTER (status = 'SUCCESS'), 0)::BIGINT AS rows_matched,
  coalesce(sum(rows_out) FILTER (status = 'SUCCESS'), 0)::BIGINT AS rows_out, coalesce(sum(runtime_s), 0)::DECIMAL(20,2) AS runtime_s,
  coalesce(sum(t0) FILTER (status = 'SUCCESS'), 0)::BIGINT AS hits_t0, coalesce(sum(t1) FILTER (status = 'SUCCESS'), 0)::BIGINT AS hits_t1,
  coalesce(sum(t2) FILTER (status = 'SUCCESS'), 0)::BIGINT AS hits_t2, coalesce(sum(t3) FILTER (status = 'SUCCESS'), 0)::BIGINT AS hits_t3,
  coalesce(sum(other) FILTER (status = 'SUCCESS'), 0)::BIGINT AS hits_other
FROM jobs LEFT JOIN hits USING (job_id) GROUP BY ALL"""
