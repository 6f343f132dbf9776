"""Column expressions that bind JSON log text to typed fields.

Logs are open JSON objects. Binding follows fixed rules, evaluated JVM-side on a
parsed ``VARIANT`` value:

* a log is usable only if its text is one strict JSON object (no arrays, ``null``,
  empty or broken text, no duplicate keys);
* field names are case-sensitive;
* a text field takes the text of a JSON string or number and is null for any other
  JSON type (boolean, object, array, null);
* an integer field takes a JSON integer only: a quoted or fractional number is null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .barrier import computed_once

_INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_NUMBER_KINDS = _INTEGER_KINDS + ("FLOAT", "DOUBLE")

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1


def json_object(text: Column) -> Column:
    """Parse text into a VARIANT, or null unless the text is one well-formed JSON object and nothing else.

    Spark's parser stops at the end of the first value and ignores what follows. The
    text is therefore parsed as the first element of an array whose second element is
    the text's own hash: anything after the object would displace or break that.
    """
    mark = F.xxhash64(text)
    framed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))
    whole = computed_once(framed, lambda v: F.when(F.try_variant_get(v, "$[1]", "bigint") == mark,
                                                   F.try_variant_get(v, "$[0]", "variant")))
    return F.when(text.rlike(r"^[ \t\r\n]*\{"), whole)


def field(obj: Column, name: str) -> Column:
    """The top-level member ``name`` of a parsed object as a VARIANT (SQL null when absent)."""
    return F.try_variant_get(obj, f"$.{name}", "variant")


def kind(value: Column) -> Column:
    """JSON type of a VARIANT: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN, VOID, OBJECT<..>, ARRAY<..>."""
    return F.schema_of_variant(value)


def is_text_kind(k: Column) -> Column:
    """True for the JSON types that have a text: strings and numbers."""
    return (k == "STRING") | k.isin(*_NUMBER_KINDS) | k.startswith("DECIMAL")


def is_integer_kind(k: Column) -> Column:
    """True for JSON integers."""
    return k.isin(*_INTEGER_KINDS)


def scalar_text(value: Column) -> Column:
    """Text of a JSON string or number held in a VARIANT; null for every other JSON type."""
    return F.when(is_text_kind(kind(value)), F.try_variant_get(value, "$", "string"))


def integer64(value: Column) -> Column:
    """A JSON integer in ``bigint`` range; null for quoted, fractional or other values."""
    return F.when(is_integer_kind(kind(value)), F.try_variant_get(value, "$", "bigint"))


def integer32(value: Column) -> Column:
    """A JSON integer in ``int`` range; null otherwise."""
    big = integer64(value)
    return F.when(big.between(INT32_MIN, INT32_MAX), big.cast("int"))


def any_text(value: Column) -> Column:
    """Text of a scalar, or the JSON text of an object or array; null for a missing or null member."""
    k = kind(value)
    return (F.when(is_text_kind(k), F.try_variant_get(value, "$", "string"))
            .when(k.startswith("OBJECT") | k.startswith("ARRAY") | (k == "BOOLEAN"), F.to_json(value)))
