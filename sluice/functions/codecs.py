"""Message payload codecs as Spark column expressions.

* Integers travel as big-endian two's complement in their shortest form
  (1 byte for -128..127, 2 for -32768..32767, 3 for -8388608..8388607, else 4).
  Decoding sign-extends 1-4 byte payloads and keeps the last 4 bytes of longer
  ones as a signed 32-bit value.
* Text travels as UTF-8; decoding replaces each maximal ill-formed byte
  sequence by U+FFFD.
* JSON records: each destination field takes the text of the same-named
  top-level JSON field (see :func:`json_fields`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ------------------------------------------------------------------ integers

def decode_int(payload: Column | str) -> Column:
    """Big-endian two's-complement bytes to INT; NULL for an empty payload."""
    p = _col(payload)
    n = F.octet_length(p)
    unsigned = F.conv(F.right(F.hex(p), F.lit(8)), 16, 10).cast("long")
    shift = F.lit(64) - F.lit(8) * F.least(n, F.lit(4))
    signed = F.call_function("shiftright", F.call_function("shiftleft", unsigned, shift), shift)
    return F.when(n > 0, signed.cast("int"))


def int_width(value: Column | str) -> Column:
    """Bytes of the shortest two's-complement form of an INT."""
    v = _col(value)
    return (F.when(v.between(-128, 127), F.lit(1))
            .when(v.between(-32768, 32767), F.lit(2))
            .when(v.between(-8388608, 8388607), F.lit(3))
            .otherwise(F.lit(4)))


def encode_int(value: Column | str) -> Column:
    """INT to its shortest big-endian two's-complement bytes."""
    v = _col(value)
    hex16 = F.lpad(F.hex(v.cast("long")), 16, "0")
    return F.unhex(F.right(hex16, F.lit(2) * int_width(v)))


# ------------------------------------------------------------------ text

def decode_utf8(payload: Column | str) -> Column:
    """UTF-8 bytes to a string, each maximal ill-formed sequence becoming U+FFFD."""
    return F.make_valid_utf8(_col(payload).cast("string"))


def encode_utf8(text: Column | str) -> Column:
    """The UTF-8 bytes of a string, exactly as stored."""
    return _col(text).cast("binary")


# ------------------------------------------------------------------ JSON

# Strict parsing: single-quoted strings and NaN/Infinity are malformed JSON.
JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "mode": "PERMISSIVE"}
_CORRUPT = "_corrupt_record"

# Outcomes of parsing a payload against a list of destination fields.
JSON_OK = "ok"                  # an object holding every field
JSON_MISSING = "missing_field"  # an object lacking a field (a JSON null is present)
JSON_NOT_OBJECT = "not_object"  # valid JSON whose top value is not an object
JSON_BLANK = "blank"            # empty or white space only
JSON_MALFORMED = "malformed"    # not parseable


def json_fields(text: Column | str, fields: Sequence[str]) -> Column:
    """Parse a JSON text against destination ``fields``.

    Returns a struct with ``status`` (one of the ``JSON_*`` outcomes) and one
    STRING member per field holding the field's text: a string's value with
    escapes decoded, an integer's digits, another number as the shortest text
    of its double ('1.50' gives '1.5', '1e3' gives '1000.0'), ``true`` /
    ``false``, ``null`` for JSON null, and ``''`` for an array or object.  The
    last of repeated names wins; outer white space and text after the value are
    ignored.  Members are NULL unless the status is ``ok`` or the field is
    present in a ``missing_field`` object.

    Two parses run per payload: one into VARIANT members to learn each value's
    kind (missing, null, container, scalar) and one into STRING members for the
    scalar text, which keeps the number formatting above.
    """
    t = _col(text)
    kinds_schema = T.StructType([T.StructField(f, T.VariantType()) for f in fields]
                                + [T.StructField(_CORRUPT, T.StringType())])
    texts_schema = T.StructType([T.StructField(f, T.StringType()) for f in fields])
    kinds = F.from_json(t, kinds_schema, {**JSON_OPTIONS, "columnNameOfCorruptRecord": _CORRUPT})
    texts = F.from_json(t, texts_schema, JSON_OPTIONS)
    whole = F.from_json(t, T.VariantType(), JSON_OPTIONS)
    missing = F.lit(False)
    for f in fields:
        missing = missing | kinds[f].isNull()
    status = (F.when(kinds.isNull(), F.lit(JSON_BLANK))
              .when(kinds[_CORRUPT].isNull(), F.when(missing, F.lit(JSON_MISSING)).otherwise(F.lit(JSON_OK)))
              .when(whole.isNotNull(), F.lit(JSON_NOT_OBJECT))
              .otherwise(F.lit(JSON_MALFORMED)))
    is_object = kinds.isNotNull() & kinds[_CORRUPT].isNull()
    members = []
    for f in fields:
        kind = F.schema_of_variant(kinds[f])
        value = (F.when(kind == "VOID", F.lit("null"))
                 .when(kind.startswith("ARRAY") | kind.startswith("OBJECT"), F.lit(""))
                 .when(kind == "STRING", texts[f])
                 .otherwise(F.replace(texts[f], F.lit('"'), F.lit(""))))  # "Infinity" comes quoted
        members.append(F.when(is_object & kinds[f].isNotNull(), value).alias(f))
    return F.struct(status.alias("status"), *members)


def compact_json(*cols: Column | str) -> Column:
    """Compact JSON object of the given columns, NULLs written as ``null``."""
    return F.to_json(F.struct(*[_col(c) for c in cols]), {"ignoreNullFields": "false"})
