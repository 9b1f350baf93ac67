"""Identifier codecs as Column expressions: stored ids, transaction tokens, stable ids, proxies.

* stored id: AES-GCM of the plain location id under a 16/24/32-byte base key, laid out as
  12-byte IV, ciphertext, 16-byte tag, written as base64url with '~' for '=' padding;
* transaction token: AES-GCM under the scheme key of the JSON
  {"location_id", "timestamp", "enc_client_id", "tier"}, base64url with '~', then '.0';
* stable id: tier + '-' + the RFC 4122 version-5 UUID of a namespace and the name
  str(decoder id) + str(encoder id) + plain id;
* keyed SHA-256 digest and keyed polynomial hash: cheap proxy codecs for throughput runs.

Everything is built from Spark built-ins (aes_encrypt, try_aes_decrypt, sha1, sha2,
base64, higher-order functions), so the codecs run inside generated code with no Python
worker. Keys may be given as columns: `secret` puts one into a table of a single row and
reads it in a subquery, so that plans and event logs name the column and not the key.

`Codec` is what jobs need of a codec, as functions of columns. `standard_codec` has the formats above;
a job takes any other one that is built of columns, pandas UDFs included.
"""

from __future__ import annotations

import base64
import binascii
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

TOKEN_SUFFIX = ".0"
TOKEN_SCHEMA = StructType(
    [
        StructField("location_id", StringType()),
        StructField("timestamp", LongType()),
        StructField("enc_client_id", LongType()),
        StructField("tier", StringType()),
    ]
)
# Multipliers of the polynomial proxy hash, one per character position 1..21.
POLY_PRIMES = (31, 37, 41, 43, 47, 53, 59, 61, 67, 71, 73, 79, 83, 89, 97, 101, 103, 107, 109, 113, 127)
MASK63 = (1 << 63) - 1


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def secret(spark: SparkSession, value: bytes | str | int) -> Column:
    """value as a column of a table with one row, which no plan shows."""
    kind = {bytes: "binary", str: "string", int: "bigint"}[type(value)]
    row = (bytearray(value) if isinstance(value, bytes) else value,)
    return spark.createDataFrame([row], f"secret {kind}").scalar()


def _key(k: bytes | str | Column) -> Column:
    if isinstance(k, Column):
        return k
    if isinstance(k, str):
        k = bytes.fromhex(k)
    return F.lit(bytearray(k))


def _swapped(text: Column, pairs: dict[str, str]) -> Column:
    """text with each string replaced; for a few rare characters that takes less time than translate()."""
    return reduce(lambda t, pair: F.replace(t, F.lit(pair[0]), F.lit(pair[1])), pairs.items(), text)


def b64url(binary: Column) -> Column:
    """base64url text with '~' for padding; Spark's line breaks are removed."""
    return _swapped(F.base64(binary), {"\r\n": "", "+": "-", "/": "_", "=": "~"})


def from_b64url(text: Column) -> Column:
    """Bytes of base64url text with '~' padding; NULL when the text is not valid base64.

    Text that the decoder would bear although it isn't valid gets a character that it refuses. So the text is used only once,
    and an expression that gives it isn't computed again.
    """
    invalid = r"\A(?!(?:[A-Za-z0-9+/]{4})*+(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?\z)"
    return F.try_to_binary(F.regexp_replace(_swapped(text, {"-": "+", "_": "/", "~": "="}), invalid, "!"), F.lit("base64"))


def encrypt_id(plain: Column | str, key: bytes | str | Column) -> Column:
    """Stored id of a plain id: base64url(IV ‖ AES-GCM ciphertext ‖ tag). Random IV."""
    return b64url(F.aes_encrypt(F.encode(_col(plain), "UTF-8"), _key(key), F.lit("GCM")))


def decrypt_id(stored: Column | str, key: bytes | str | Column) -> Column:
    """Plain id of a stored id; NULL when not base64url, too short, or not authentic."""
    return F.decode(F.try_aes_decrypt(from_b64url(_col(stored)), _key(key), F.lit("GCM")), "UTF-8")


def encode_token(plain: Column | str, ts_seconds: Column | str, client_id: int | Column, scheme_key: bytes | str | Column) -> Column:
    """Transaction token for a plain id; NULL when the plain id is NULL."""
    plain = _col(plain)
    client = client_id if isinstance(client_id, Column) else F.lit(int(client_id))
    payload = F.to_json(
        F.struct(
            plain.alias("location_id"),
            _col(ts_seconds).cast("bigint").alias("timestamp"),
            client.cast("bigint").alias("enc_client_id"),
            F.lit("T0").alias("tier"),
        )
    )
    token = F.concat(b64url(F.aes_encrypt(F.encode(payload, "UTF-8"), _key(scheme_key), F.lit("GCM"))), F.lit(TOKEN_SUFFIX))
    return F.when(plain.isNotNull(), token)


def encode_token_from_stored(
    stored: Column | str, base_key: bytes | str | Column, ts_seconds: Column | str, client_id: int | Column, scheme_key: bytes | str | Column
) -> Column:
    return encode_token(decrypt_id(stored, base_key), ts_seconds, client_id, scheme_key)


def decode_token(token: Column | str, scheme_key: bytes | str | Column) -> Column:
    """Struct(location_id, timestamp, enc_client_id, tier) of a token; NULL fields when bad."""
    token = _col(token)
    body = F.when(token.endswith(TOKEN_SUFFIX), token.substr(F.lit(1), F.length(token) - F.lit(2)))
    return F.from_json(F.decode(F.try_aes_decrypt(from_b64url(body), _key(scheme_key), F.lit("GCM")), "UTF-8"), TOKEN_SCHEMA)


def uuid5_text(namespace: str | Column, name: Column) -> Column:
    """Lower-case 8-4-4-4-12 text of the version-5 UUID of a namespace UUID and a UTF-8 name."""
    ns = namespace if isinstance(namespace, Column) else F.lit(namespace)
    ns_bytes = F.unhex(F.regexp_replace(ns, "-", ""))
    h = F.sha1(F.concat(ns_bytes, F.encode(name, "UTF-8")))
    variant = F.lower(F.hex(F.conv(F.substring(h, 17, 1), 16, 10).cast("int").bitwiseAND(3).bitwiseOR(8)))
    return F.concat(
        F.substring(h, 1, 8), F.lit("-"),
        F.substring(h, 9, 4), F.lit("-5"),
        F.substring(h, 14, 3), F.lit("-"),
        variant, F.substring(h, 18, 3), F.lit("-"),
        F.substring(h, 21, 12),
    )


def stable_id(plain: Column | str, namespace: str | Column, decoder_id, encoder_id, tier: Column | str) -> Column:
    """tier + '-' + uuid5(namespace, str(decoder) + str(encoder) + plain)."""
    dec = decoder_id if isinstance(decoder_id, Column) else F.lit(str(decoder_id))
    enc = encoder_id if isinstance(encoder_id, Column) else F.lit(str(encoder_id))
    name = F.concat(dec.cast("string"), enc.cast("string"), _col(plain))
    return F.concat(_col(tier), F.lit("-"), uuid5_text(namespace, name))


def key_bytes(key_str: str) -> bytes:
    """Key bytes of a text key: base64url ('~' as '=', padded to a multiple of 4), else UTF-8[:32]."""
    text = key_str.replace("~", "=")
    text = text + "=" * (-len(text) % 4)
    try:
        return base64.urlsafe_b64decode(text)
    except (binascii.Error, ValueError):
        return key_str.encode("utf-8")[:32]


def keyed_digest(value: Column | str, key: str | Column) -> Column:
    """base64url of SHA-256(key bytes ‖ UTF-8 value) without padding (43 characters). key: text, or a column of bytes."""
    known = key if isinstance(key, Column) else F.lit(bytearray(key_bytes(key)))
    digest = F.unhex(F.sha2(F.concat(known, F.encode(_col(value), "UTF-8")), 256))
    return F.translate(F.base64(digest), "+/=", "-_")


def poly_seed(key_str: str) -> int:
    return int.from_bytes(key_bytes(key_str)[:8].ljust(8, b"\x00"), "big") & MASK63


def poly_hash(value: Column | str, key: str | Column) -> Column:
    """(Σ byte_i · prime_i over 21 zero-padded ASCII bytes) XOR seed, masked to 63 bits, as text. key: text, or a column with its seed."""
    v, seed = _col(value), key if isinstance(key, Column) else F.lit(poly_seed(key))

    def term(nth: int, prime: int) -> Column:
        code = F.ascii(F.substring(v, nth, 1))
        return F.when(code > 127, 63).otherwise(code) * prime

    total = reduce(add, (term(i, p) for i, p in enumerate(POLY_PRIMES, 1))).cast("bigint")
    return F.when(v.isNotNull(), total.bitwiseXOR(seed).bitwiseAND(F.lit(MASK63)).cast("string"))


@dataclass(frozen=True)
class Codec:
    """How jobs read and make identifiers."""

    #: Plain id of a stored one; null where it can't be read.
    open_id: Callable[[Column], Column]
    #: Token of a plain id, epoch seconds and the encoding client.
    make_token: Callable[[Column, Column, Column], Column]
    #: Struct with location_id, timestamp and enc_client_id of a token; nulls where it can't be read.
    open_token: Callable[[Column], Column]
    #: Stable id of a plain id, namespace, decoding and encoding client, and tier.
    stable_id: Callable[[Column, Column, Column, Column, Column], Column] = stable_id


def keyed_codec(open_id: Callable[[Column], Column], scheme_key: Column) -> Codec:
    """The formats above, with tokens under a column of scheme keys."""
    return Codec(
        open_id=open_id,
        make_token=lambda plain, seconds, client: encode_token(plain, seconds, client, scheme_key),
        open_token=lambda token: decode_token(token, scheme_key),
    )


def standard_codec(spark: SparkSession, base_key: bytes, scheme_key: bytes) -> Codec:
    base = secret(spark, base_key)
    return keyed_codec(lambda stored: decrypt_id(stored, base), secret(spark, scheme_key))
