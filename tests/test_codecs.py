"""Codec laws and golden values on small frames built by the tests."""

from __future__ import annotations

import base64
import hashlib
import uuid

from pyspark.sql import functions as F

from geofuse.functions import codecs as C

KEY = bytes.fromhex("00112233445566778899aabbccddeeff")
OTHER = bytes.fromhex("0f1e2d3c4b5a69788796a5b4c3d2e1f0")
SCHEME = bytes.fromhex("ffeeddccbbaa99887766554433221100")


def test_stable_id_golden(spark):
    df = spark.createDataFrame([("sample-location-7", "T0")], "p string, tier string")
    got = df.select(C.stable_id("p", "11111111-1111-1111-1111-111111111111", 1, 11, F.col("tier"))).first()[0]
    assert got == "T0-2a2ff515-b7ac-5a83-9a86-4ada7aba815f"


def test_stable_id_equals_python_uuid5(spark):
    ns = "ed5997d9-861e-43da-adfd-0000549f6c32"
    ids = ["A", "31F24ZE1W1YX58K2R1139", "é-non-ascii", ""]
    df = spark.createDataFrame([(i,) for i in ids], "p string")
    got = [r[0] for r in df.select(C.stable_id("p", ns, 1000, 1000, F.lit("T2"))).collect()]
    want = ["T2-" + str(uuid.uuid5(uuid.UUID(ns), "10001000" + i)) for i in ids]
    assert got == want


def test_stored_id_round_trip_and_layout(spark):
    rows = [("31F24ZE1W1YX58K2R1139",), ("4SV5XGYRWPT8AS6M04A8SMGVBZ",), (None,)]
    df = spark.createDataFrame(rows, "p string").withColumn("enc", C.encrypt_id("p", KEY))
    out = df.select("p", "enc", C.decrypt_id("enc", KEY).alias("back"), C.decrypt_id("enc", OTHER).alias("wrong")).collect()
    for r in out:
        if r.p is None:
            assert r.enc is None and r.back is None
            continue
        raw = base64.urlsafe_b64decode(r.enc.replace("~", "="))
        assert len(raw) == len(r.p) + 28
        assert r.back == r.p and r.wrong is None
        assert "\n" not in r.enc and "=" not in r.enc


def test_base64url_of_every_byte(spark):
    raw = bytes(range(256)) + b"\xff"
    df = spark.createDataFrame([(bytearray(raw),)], "raw binary").withColumn("text", C.b64url(F.col("raw")))
    back = df.select("text", C.from_b64url(F.col("text")).alias("back"))
    assert tuple(back.first()) == (base64.urlsafe_b64encode(raw).decode().replace("=", "~"), raw)
    # translate() looks at each character by itself, which is slow for long tokens.
    assert "translate(" not in back._jdf.queryExecution().optimizedPlan().toString()


def test_decrypt_rejects_garbage(spark):
    df = spark.createDataFrame([("not base64!",), ("abcd",), ("",)], "enc string")
    assert [r[0] for r in df.select(C.decrypt_id("enc", KEY)).collect()] == [None, None, None]


def test_token_round_trip_and_damage(spark):
    df = spark.createDataFrame([("PLAINID0001", 1767225600), ("PLAINID0002", -5)], "p string, ts bigint")
    tok = df.withColumn("t", C.encode_token("p", "ts", 1000, SCHEME))
    rows = tok.select(
        "p", "ts", "t", C.decode_token("t", SCHEME).alias("d"),
        C.decode_token(F.expr("substr(t, 1, length(t) - 2)"), SCHEME).alias("nosuffix"),
    ).collect()
    for r in rows:
        assert r.t.endswith(".0")
        assert r.d.location_id == r.p and r.d.timestamp == r.ts and r.d.enc_client_id == 1000
        assert r.nosuffix is None or r.nosuffix.location_id is None


def test_keyed_digest_matches_hashlib(spark):
    key_str = "c2VjcmV0LWtleQ"
    kb = C.key_bytes(key_str)
    df = spark.createDataFrame([("ABCDEFGHIJKLMNOPQRSTU",), ("X",)], "v string")
    got = [r[0] for r in df.select(C.keyed_digest("v", key_str)).collect()]
    want = [base64.urlsafe_b64encode(hashlib.sha256(kb + v.encode()).digest()).decode().rstrip("=") for v in ("ABCDEFGHIJKLMNOPQRSTU", "X")]
    assert got == want and all(len(g) == 43 for g in got)


def test_key_bytes_falls_back_to_utf8():
    assert C.key_bytes("not*base64") == b"not*base64"


def test_poly_hash_matches_python(spark):
    key_str = "c2VjcmV0LWtleS1mb3ItdGhyb3VnaHB1dC1ydW5z"
    seed = C.poly_seed(key_str)

    def py(v: str) -> str:
        b = [ord(ch) if ord(ch) < 128 else 63 for ch in v[:21]] + [0] * (21 - min(len(v), 21))
        return str((sum(x * p for x, p in zip(b, C.POLY_PRIMES)) ^ seed) & C.MASK63)

    vals = ["31F24ZE1W1YX58K2R1139", "SHORT", "ÄÖÜ", "A" * 30]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    assert [r[0] for r in df.select(C.poly_hash("v", key_str)).collect()] == [py(v) for v in vals]


def test_only_padded_text_of_the_alphabet_is_read(spark):
    df = spark.createDataFrame([("YWI~",), ("YWI",), ("YW I~",), ("YWI~\n",), ("YWI~YWI~",), ("Y?I~",), ("-_-_",), ("",), (None,)], "t string")
    assert [r[0] for r in df.select(C.from_b64url(F.col("t"))).collect()] == [b"ab", None, None, None, None, None, b"\xfb\xff\xbf", b"", None]
