"""IP address text handling as Column expressions (no Python UDFs).

* family routing: text with ':' takes the IPv6 path, other non-NULL text the IPv4 path;
* canonical dotted quads: four decimal octets 0-255, no leading zeros, no spaces;
* fixed-width upper-case hex forms (8 digits for IPv4, 32 for IPv6), whose lexicographic
  order equals numeric order, so range tests are plain string comparisons;
* shared-prefix levels of a range, the bucket key of the prefix range join.

All of it compiles to scalar Catalyst expressions, so it stays in the JVM and inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One decimal octet 0-255 without leading zeros.
_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
# \A and \z anchor at the true ends; Java's $ would also accept a trailing newline.
CANONICAL_QUAD_RE = r"\A" + _OCTET + r"(\." + _OCTET + r"){3}\z"
_V6_QUAD_TAIL_RE = r"\A(.*:)(" + _OCTET + r"(\." + _OCTET + r"){3})\z"

# Shared-prefix levels of the IPv6 cascade, in hex characters, narrowest first.
IPV6_LEVELS = (12, 10, 8, 6, 4, 0)
# Bucket levels for IPv4 ranges in hex characters: /24, /16, /8 and the whole space.
IPV4_LEVELS = (6, 4, 2, 0)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ip_family(c: Column | str) -> Column:
    """'v6' if the text contains ':', 'v4' for other non-NULL text, NULL for NULL."""
    c = _col(c)
    return F.when(c.isNull(), F.lit(None).cast("string")).when(
        c.contains(":"), F.lit("v6")
    ).otherwise(F.lit("v4"))


def is_canonical_ipv4(c: Column | str) -> Column:
    c = _col(c)
    return F.coalesce(c.rlike(CANONICAL_QUAD_RE), F.lit(False))


def _octets(c: Column) -> Column:
    return F.split(c, r"\.")


def ipv4_to_long(c: Column | str) -> Column:
    """Numeric value of a canonical dotted quad; NULL for anything else."""
    c = _col(c)
    o = _octets(c)
    value = (
        o.getItem(0).cast("bigint") * 16777216
        + o.getItem(1).cast("bigint") * 65536
        + o.getItem(2).cast("bigint") * 256
        + o.getItem(3).cast("bigint")
    )
    return F.when(is_canonical_ipv4(c), value)


def long_to_ipv4(c: Column | str) -> Column:
    """Canonical dotted quad of a value in [0, 2^32)."""
    c = _col(c).cast("bigint")
    return F.concat_ws(
        ".",
        F.shiftright(c, 24).bitwiseAND(255).cast("string"),
        F.shiftright(c, 16).bitwiseAND(255).cast("string"),
        F.shiftright(c, 8).bitwiseAND(255).cast("string"),
        c.bitwiseAND(255).cast("string"),
    )


def _hex2(x: Column) -> Column:
    return F.lpad(F.hex(x.cast("int")), 2, "0")


def ipv4_hex(c: Column | str) -> Column:
    """8 upper-case hex digits of a canonical dotted quad; NULL for anything else."""
    c = _col(c)
    o = _octets(c)
    text = F.concat(_hex2(o.getItem(0)), _hex2(o.getItem(1)), _hex2(o.getItem(2)), _hex2(o.getItem(3)))
    return F.when(is_canonical_ipv4(c), text)


def _quad_tail_to_groups(quad: Column) -> Column:
    o = _octets(quad)
    g1 = o.getItem(0).cast("int") * 256 + o.getItem(1).cast("int")
    g2 = o.getItem(2).cast("int") * 256 + o.getItem(3).cast("int")
    return F.concat(F.lower(F.hex(g1)), F.lit(":"), F.lower(F.hex(g2)))


_FULL_V6_RE = r"\A([0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}\z"


def _count(text: Column, sub: str) -> Column:
    return ((F.length(text) - F.length(F.replace(text, F.lit(sub), F.lit("")))) / F.lit(len(sub))).cast("int")


def ipv6_hex(c: Column | str) -> Column:
    """32 upper-case hex digits of IPv6 text, NULL when the text is not a valid address.

    Accepts letters in any case, at most one '::' standing for one or more zero groups,
    1-4 hex digits per group, and a final dotted-quad IPv4 tail worth two groups. Text with
    a '%' zone suffix, spaces, empty groups, nine groups or two '::' gives NULL.

    Only scalar string built-ins are used (no lambdas), so the whole expression compiles
    into generated code: the tail is rewritten to two hex groups, the '::' gap is expanded
    with repeat('0:', missing), and the eight-group result is checked by one pattern.
    """
    c = _col(c)
    quad = F.regexp_extract(c, _V6_QUAD_TAIL_RE, 2)
    text = F.when(quad != "", F.concat(c.substr(F.lit(1), F.length(c) - F.length(quad)), _quad_tail_to_groups(quad))).otherwise(c)
    colons = _count(text, ":")
    starts, ends = text.startswith("::"), text.endswith("::")
    given = colons - F.when(starts, 1).otherwise(0) - F.when(ends, 1).otherwise(0)
    missing = F.lit(8) - given
    full = (
        F.when(text == "::", F.lit("0:0:0:0:0:0:0:0"))
        .when(starts, F.concat(F.repeat(F.lit("0:"), missing), text.substr(F.lit(3), F.length(text))))
        .when(ends, F.concat(text.substr(F.lit(1), F.length(text) - 2), F.repeat(F.lit(":0"), missing)))
        .otherwise(F.replace(text, F.lit("::"), F.concat(F.lit(":"), F.repeat(F.lit("0:"), missing))))
    )
    double = _count(text, "::")
    full = F.when(double == 0, text).when((double == 1) & ~text.contains(":::") & (missing >= 1), full)
    g = F.split(full, ":")
    hex_text = F.upper(F.concat(*[F.lpad(g.getItem(i), 4, "0") for i in range(8)]))
    valid = c.isNotNull() & ~c.contains("%") & F.coalesce(full.rlike(_FULL_V6_RE), F.lit(False))
    return F.when(valid, hex_text)


def shared_prefix_level(start_hex: Column | str, end_hex: Column | str, levels=IPV6_LEVELS) -> Column:
    """Largest level p in `levels` whose first p characters of both ends agree."""
    s, e = _col(start_hex), _col(end_hex)
    expr = None
    for p in sorted(levels, reverse=True):
        cond = F.substring(s, 1, p) == F.substring(e, 1, p) if p > 0 else F.lit(True)
        expr = F.when(cond, F.lit(p)) if expr is None else expr.when(cond, F.lit(p))
    return expr.otherwise(F.lit(None).cast("int")).cast("int")


def prefix_of(c: Column | str, level: Column | str) -> Column:
    """First `level` characters of c ('' for level 0)."""
    return _col(c).substr(F.lit(1), _col(level))


def ipv4_block24(c: Column | str) -> Column:
    """The /24 block of a canonical dotted quad as 'a.b.c.0/24'."""
    c = _col(c)
    return F.concat(F.regexp_extract(c, r"\A(\d+\.\d+\.\d+)\.\d+\z", 1), F.lit(".0/24"))


def with_ipv6_hex(df, src: str, out: str):
    """df plus column `out` = ipv6_hex(src), computed in stages so no piece runs twice.

    As one expression the pieces of `ipv6_hex` are inlined into each other and the
    regex and gap expansion are evaluated several times per row. Here every stage is its
    own projection over the previous one's columns, so each runs once per row.
    """
    src_c = F.col(src)
    q = F.col("_v6_q")
    t = F.col("_v6_t")
    f = F.col("_v6_f")
    g = F.col("_v6_g")
    starts, ends = t.startswith("::"), t.endswith("::")
    df = df.withColumn("_v6_q", F.regexp_extract(src_c, _V6_QUAD_TAIL_RE, 2))
    df = df.withColumn(
        "_v6_t",
        F.when(q != "", F.concat(src_c.substr(F.lit(1), F.length(src_c) - F.length(q)), _quad_tail_to_groups(q))).otherwise(src_c),
    )
    df = df.withColumn("_v6_m", F.lit(8) - (_count(t, ":") - F.when(starts, 1).otherwise(0) - F.when(ends, 1).otherwise(0)))
    missing = F.col("_v6_m")
    expanded = (
        F.when(t == "::", F.lit("0:0:0:0:0:0:0:0"))
        .when(starts, F.concat(F.repeat(F.lit("0:"), missing), t.substr(F.lit(3), F.length(t))))
        .when(ends, F.concat(t.substr(F.lit(1), F.length(t) - 2), F.repeat(F.lit(":0"), missing)))
        .otherwise(F.replace(t, F.lit("::"), F.concat(F.lit(":"), F.repeat(F.lit("0:"), missing))))
    )
    double = _count(t, "::")
    df = df.withColumn("_v6_f", F.when(double == 0, t).when((double == 1) & ~t.contains(":::") & (missing >= 1), expanded))
    df = df.withColumn("_v6_g", F.split(f, ":"))
    ok = src_c.isNotNull() & ~src_c.contains("%") & F.coalesce(f.rlike(_FULL_V6_RE), F.lit(False))
    hex_text = F.upper(F.concat(*[F.lpad(g.getItem(i), 4, "0") for i in range(8)]))
    return df.withColumn(out, F.when(ok, hex_text)).drop("_v6_q", "_v6_t", "_v6_m", "_v6_f", "_v6_g")


def ipv4_blocks(low: Column | str, high: Column | str) -> Column:
    """The fewest aligned blocks that make up the addresses from low to high: an array of (bits, block).

    A block holds the 2^bits addresses whose value without its last `bits` bits is `block`. Halving the range again and
    again, a block is split off wherever an end is odd, so there are two of each size at most.
    """
    size = F.sequence(F.lit(0), F.lit(32))

    def split_off(bits: Column) -> Column:
        unit = F.pow(F.lit(2), bits).cast("bigint")
        first, end = F.floor((_col(low) + unit - 1) / unit), F.floor((_col(high) + 1) / unit)

        def block(number: Column, odd: Column) -> Column:
            return F.when((first < end) & (odd % 2 == 1), F.struct(bits.alias("bits"), number.alias("block")))

        return F.array(block(first, first), block(end - 1, end))

    return F.array_compact(F.flatten(F.transform(size, split_off)))


def next_hex(c: Column | str) -> Column:
    """The hex value after this one, with as many digits; NULL after the last. Digits are upper-case."""
    stem = F.rtrim(_col(c), F.lit("F"))
    step = F.translate(F.right(stem, F.lit(1)), "0123456789ABCDE", "123456789ABCDEF")
    return F.when(stem != "", F.rpad(F.concat(stem.substr(F.lit(1), F.length(stem) - 1), step), F.length(_col(c)), F.lit("0")))


def previous_hex(c: Column | str) -> Column:
    """The hex value before this one, with as many digits; NULL before the first. Digits are upper-case."""
    stem = F.rtrim(_col(c), F.lit("0"))
    step = F.translate(F.right(stem, F.lit(1)), "123456789ABCDEF", "0123456789ABCDE")
    return F.when(stem != "", F.rpad(F.concat(stem.substr(F.lit(1), F.length(stem) - 1), step), F.length(_col(c)), F.lit("F")))


def hex_to_ipv6(c: Column | str) -> Column:
    """Eight groups of four lower-case digits for a value of 32 hex digits."""
    return F.array_join(F.array(*(F.lower(F.substring(_col(c), at, 4)) for at in range(1, 33, 4))), ":")


#: What address text holds if with_repaired_ip may change it.
DAMAGED_RE = r"(?i)[, \t\r\n]|\b0[0-9]|ffff"


def with_repaired_ip(df, src: str, out: str):
    """df plus column `out`: address text without damage that leaves no doubt about the address, other text as it is.

    Of a forwarded list, the first address stays, since it names the client. White space around it goes, an
    IPv4-mapped IPv6 address becomes its dotted quad, and decimal numbers lose leading zeros.
    """
    text, value = F.col("_text"), F.col("_value")
    df = with_ipv6_hex(df.withColumn("_text", F.btrim(F.substring_index(src, ",", 1), F.lit(" \t\r\n"))), "_text", "_value")
    quad = long_to_ipv4(F.conv(F.right(value, F.lit(8)), 16, 10))
    plain = F.when(text.rlike(r"\A[0-9]+(\.[0-9]+){3}\z"), F.regexp_replace(text, r"(?<![0-9])0+(?=[0-9])", "")).otherwise(text)
    return df.withColumn(out, F.when(value.startswith("0" * 20 + "FFFF"), quad).otherwise(plain)).drop("_text", "_value")
