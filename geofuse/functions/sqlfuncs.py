"""The codecs as functions that SQL text can call by name.

`register` adds them to a session as temporary SQL functions. Their bodies are built-in expressions
in the formats of `geofuse.functions.codecs`, so values made on either side can be read on the other.
Keys are BINARY arguments. NULL values, and stored ids or tokens under another key, give NULL.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

TEXT = r"translate(base64({0}), '+/=\r\n', '-_~')"
BYTES = """CASE WHEN translate({0}, '-_~', '+/=') RLIKE '^([A-Za-z0-9+/]{{4}})*([A-Za-z0-9+/]{{2}}==|[A-Za-z0-9+/]{{3}}=)?$'
    THEN try_to_binary(translate({0}, '-_~', '+/='), 'base64') END"""
#: 28 bytes are the IV and the tag of an empty text.
DECRYPTED = "CASE WHEN octet_length({0}) >= 28 THEN decode(try_aes_decrypt({0}, {1}, 'GCM'), 'UTF-8') END"
TOKEN = "STRUCT<location_id: STRING, timestamp: BIGINT, enc_client_id: BIGINT, tier: STRING>"

PLAIN = DECRYPTED.format(f"({BYTES.format('stored')})", "base_key")
PAYLOAD = f"to_json(named_struct('location_id', {PLAIN}, 'timestamp', seconds, 'enc_client_id', encoder, 'tier', 'T0'))"
SEALED = TEXT.format(f"aes_encrypt(encode({PAYLOAD}, 'UTF-8'), scheme_key, 'GCM')")
OPENED = DECRYPTED.format(f"({BYTES.format('left(token, length(token) - 2)')})", "scheme_key")


def _stable(plain: str) -> str:
    """The tier, and the version-5 UUID of the guid and a name made of both clients and the plain id."""
    name = f"encode(concat(decoder, encoder, {plain}), 'UTF-8')"
    digest = f"sha1(concat(unhex(replace(guid, '-', '')), {name}))"
    variant = f"substr('89ab', cast(conv(substr({digest}, 17, 1), 16, 10) AS INT) % 4 + 1, 1)"
    parts = [f"substr({digest}, 1, 8)", f"substr({digest}, 9, 4)", f"concat('5', substr({digest}, 14, 3))"]
    parts += [f"concat({variant}, substr({digest}, 18, 3))", f"substr({digest}, 21, 12)"]
    return f"CASE WHEN {plain} IS NOT NULL AND tier IS NOT NULL THEN concat_ws('-', tier, {', '.join(parts)}) END"


CLIENTS = "guid STRING, decoder BIGINT, encoder BIGINT, tier STRING"
FUNCTIONS = {
    "encrypt_location(plain STRING, base_key BINARY) RETURNS STRING": TEXT.format("aes_encrypt(encode(plain, 'UTF-8'), base_key, 'GCM')"),
    "decrypt_location(stored STRING, base_key BINARY) RETURNS STRING": PLAIN,
    "encode_location_token(stored STRING, base_key BINARY, scheme_key BINARY, seconds BIGINT, encoder BIGINT) RETURNS STRING": f"CASE WHEN {PLAIN} IS NOT NULL THEN concat({SEALED}, '.0') END",
    f"decode_location_token(token STRING, scheme_key BINARY) RETURNS {TOKEN}": f"CASE WHEN token LIKE '%.0' THEN from_json({OPENED}, '{TOKEN}') END",
    f"stable_location_id(plain STRING, {CLIENTS}) RETURNS STRING": _stable("plain"),
    f"stable_id_of_stored(stored STRING, base_key BINARY, {CLIENTS}) RETURNS STRING": _stable(f"({PLAIN})"),
}


def register(spark: SparkSession) -> list[str]:
    """Add the functions to the session, replacing those of the same name; returns their names."""
    for signature, body in FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")
    return [signature.split("(")[0] for signature in FUNCTIONS]
