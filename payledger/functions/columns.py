"""Scalar column helpers.

Everything here builds Catalyst expressions from ``pyspark.sql.functions``:
no Python runs per row, so the helpers stay inside whole-stage code
generation wherever they are used.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from payledger import schemas

# Stored smallint flags: two encodings are in use, 1/0 and the ASCII codes of
# the characters '1' and '0' (49/48).  Any other value decodes to null.
FLAG_TRUE = (1, 49)
FLAG_FALSE = (0, 48)


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_flag(c) -> Column:
    c = col(c)
    return F.when(c.isin(*FLAG_TRUE), F.lit(True)).when(c.isin(*FLAG_FALSE), F.lit(False)).otherwise(F.lit(None).cast("boolean"))


def is_settling(success) -> Column:
    """A stored flag that decodes to true or false; written as ``IN`` on the
    stored value so that it can be pushed into the Parquet scan."""
    return col(success).isin(*FLAG_TRUE, *FLAG_FALSE)


def settled_status(success) -> Column:
    """PROCESSED for a successful notification, ERROR for a failed one, else null."""
    flag = decode_flag(success)
    return F.when(flag, F.lit("PROCESSED")).when(~flag, F.lit("ERROR"))


def blank_to_null(c) -> Column:
    """A missing text setting: null or the empty string (no trimming)."""
    return F.nullif(col(c), F.lit(""))


def whole_number(c) -> Column:
    """Text read as a whole number, null when it is not one."""
    c = col(c)
    return F.when(c.rlike(r"^[+-]?[0-9]+$"), c.try_cast("int"))


def is_json_object(c) -> Column:
    """True when the text is one complete JSON object and nothing else."""
    c = col(c)
    alone = F.json_array_length(F.concat(F.lit("["), c, F.lit("]"))) == 1
    return F.coalesce(F.json_object_keys(c).isNotNull() & alone & c.rlike(r"\}\s*$"), F.lit(False))


# Characters that Unicode keeps out of texts stand for a number's start, an
# escaped backslash and an escaped quote while a bag is parsed.
_NUMBER, _BACKSLASH, _QUOTE = "\uFDD0", "\uFDD1", "\uFDD2"


def _numbers_as_text(c: Column) -> Column:
    """JSON text whose numbers are strings that start with ``_NUMBER``.

    With escapes out of the way every second piece between quotes is a string.
    """
    bare = F.replace(F.replace(c, F.lit("\\\\"), F.lit(_BACKSLASH)), F.lit('\\"'), F.lit(_QUOTE))
    pieces = F.transform(F.split(bare, '"'), lambda piece, i: F.when(
        i % 2 == 0, F.regexp_replace(piece, "-?[0-9][0-9.eE+-]*", f'"{_NUMBER}$0"')).otherwise(piece))
    return F.replace(F.replace(F.array_join(pieces, '"'), F.lit(_QUOTE), F.lit('\\"')), F.lit(_BACKSLASH), F.lit("\\\\"))


def _number_as_written(value: Column) -> Column:
    nested = F.regexp_replace(value, f'"{_NUMBER}([^"]*)"', "$1")
    return F.when(value.startswith(_NUMBER), F.substring(value, 2, 2**31 - 1)).otherwise(nested)


def json_bag(c) -> Column:
    """A JSON object text as ``map<string,string>``.

    String members keep their value, other scalars and nested values become
    their compact JSON text, JSON null stays a null value and a repeated name
    keeps its last value.  Numbers keep every digit as written, which the JSON
    reader alone would restate (``1.10`` as ``1.1``).
    Null, truncated or non-object text gives null.
    """
    c = col(c)
    # Only whole numbers come back from the reader unchanged.
    restated = c.rlike("[0-9][.eE]|-0")
    exact = F.transform(F.map_entries(F.from_json(_numbers_as_text(c), schemas.PROPS)),
                        lambda e: F.struct(e["key"].alias("key"), _number_as_written(e["value"]).alias("value")))
    entries = F.when(restated, exact).otherwise(F.map_entries(F.from_json(c, schemas.PROPS)))
    # The JSON reader keeps every entry of a repeated name.
    last = F.filter(entries, lambda e, i: ~F.exists(F.slice(entries, i + 2, F.size(entries)), lambda later: later["key"] == e["key"]))
    return F.when(is_json_object(c), F.map_from_entries(last))


def drop_null_values(m: Column) -> Column:
    return F.map_filter(m, lambda k, v: v.isNotNull())


def drop_missing_values(m: Column) -> Column:
    """Drop entries whose value is null or the empty string."""
    return F.map_filter(m, lambda k, v: v.isNotNull() & (v != F.lit("")))


def sorted_json(m: Column) -> Column:
    """A map as a compact JSON object with sorted keys; null for a null map."""
    return F.to_json(F.map_from_entries(F.array_sort(F.map_entries(m))))


def lookup(m: Column, key: str) -> Column:
    """Value under ``key``, null when the map is null or lacks it."""
    return F.try_element_at(m, F.lit(key))


# ---------------------------------------------------------------- amounts

def minor_units(amount, factor) -> Column:
    """Amount times the currency factor as a long, null unless it is whole."""
    product = col(amount) * col(factor)
    return F.when(F.floor(product) == product, product.try_cast("long"))


def is_fractional_minor(amount, factor) -> Column:
    product = col(amount) * col(factor)
    return F.floor(product) != product


def from_minor_units(value, factor) -> Column:
    """Minor units divided exactly by the currency factor, as a ledger amount.

    The quotient of a whole number by a power of ten up to 10**5 is exact at
    scale 6; values beyond ``decimal(15,9)`` give null.
    """
    quotient = col(value).cast("decimal(20,0)") / col(factor)
    return quotient.try_cast(schemas.LEDGER_AMOUNT)


def out_of_ledger_range(amount) -> Column:
    """An amount the ledger's ``decimal(15,9)`` cannot hold."""
    return F.abs(col(amount)) >= F.lit(1000000)


# ------------------------------------------------------------- signatures

def _xor_bytes(padded_key: Column, pad: int) -> Column:
    hexed = F.hex(padded_key)
    byte_hex = F.transform(
        F.sequence(F.lit(0), F.lit(63)),
        lambda i: F.lpad(
            F.hex(F.conv(F.substring(hexed, i * 2 + 1, 2), 16, 10).cast("int").bitwiseXOR(F.lit(pad))), 2, "0"
        ),
    )
    return F.unhex(F.array_join(byte_hex, ""))


def hmac_pads(hex_key) -> tuple[Column, Column]:
    """Inner and outer HMAC-SHA256 pads (RFC 2104) of a hex-encoded key.

    Keys longer than the 64-byte block are hashed first; shorter keys are
    padded with zero bytes.  An invalid hex key gives null pads.
    """
    raw = F.unhex(col(hex_key))
    raw = F.when(F.length(raw) > 64, F.unhex(F.sha2(raw, 256))).otherwise(raw)
    padded = F.concat(raw, F.unhex(F.repeat(F.lit("00"), F.lit(64) - F.length(raw))))
    return _xor_bytes(padded, 0x36), _xor_bytes(padded, 0x5C)


def hmac_sha256_base64(inner_pad, outer_pad, message) -> Column:
    """Base64 HMAC-SHA256 of the UTF-8 text ``message`` from precomputed pads."""
    inner = F.unhex(F.sha2(F.concat(col(inner_pad), F.encode(col(message), "UTF-8")), 256))
    return F.base64(F.unhex(F.sha2(F.concat(col(outer_pad), inner), 256)))


def signed_text(*fields) -> Column:
    """Fields joined by ':' with null as the empty string."""
    return F.concat_ws(":", *[F.coalesce(col(f).cast("string"), F.lit("")) for f in fields])
