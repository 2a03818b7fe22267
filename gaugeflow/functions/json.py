"""Decoding landed payloads and reading typed fields out of parsed JSON.

Payloads are bytes meant to be one UTF-8 JSON object. Invalid UTF-8 byte sequences are dropped,
then the text is parsed strictly (double quotes only, no NaN or Infinity, no leading zeros).
Top-level fields are parsed as VARIANT so that the JSON type of each field (string, number,
boolean, object, array, null) stays known: a number sent as text and a number sent as a JSON
number are both numbers, but only a JSON string is a log text or an id.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Top-level message fields we read; every other field is ignored.
ENVELOPE = T.StructType([
    T.StructField("type", T.VariantType()),
    T.StructField("uuid", T.VariantType()),
    T.StructField("data", T.VariantType()),
    T.StructField("gathered_at", T.VariantType()),
    T.StructField("gateway", T.VariantType()),
    T.StructField("devices", T.VariantType()),
])

STRICT_JSON = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
    "allowUnquotedFieldNames": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
    "allowComments": "false",
}

# A valid UTF-8 sequence, its bytes read as the characters U+0000 to U+00FF; or else any one byte.
_SEQUENCE_OR_BYTE = (
    r"(?s)([\x00-\x7F]|[\xC2-\xDF][\x80-\xBF]|\xE0[\xA0-\xBF][\x80-\xBF]|[\xE1-\xEC\xEE\xEF][\x80-\xBF]{2}|\xED[\x80-\x9F][\x80-\xBF]"
    r"|\xF0[\x90-\xBF][\x80-\xBF]{2}|[\xF1-\xF3][\x80-\xBF]{3}|\xF4[\x80-\x8F][\x80-\xBF]{2})|."
)


def decode_utf8(payload: Column) -> Column:
    """Bytes to text, dropping every byte that belongs to no valid UTF-8 sequence."""
    repaired = F.encode(F.regexp_replace(F.decode(payload, "ISO-8859-1"), _SEQUENCE_OR_BYTE, "$1"), "ISO-8859-1")
    return F.when(F.is_valid_utf8(payload), payload.cast("string")).otherwise(repaired.cast("string"))


def parse_object(text: Column, fields: T.StructType = ENVELOPE) -> Column:
    """The top-level ``fields``, ``type`` among them, of a text that is exactly one JSON object, else NULL.

    JSON readers stop after the first value, whatever follows. So the text is parsed as the first
    element of an array that ends with a mark, the text's own hash: any further content either breaks
    the array or changes its length.
    """
    mark = F.md5(text)
    both = F.from_json(F.concat(F.lit("["), text, F.lit(',{"type":"'), mark, F.lit('"}]')), T.ArrayType(fields), STRICT_JSON)
    marked = F.try_variant_get(F.get(both, F.lit(1))["type"], "$", "string") == mark
    return F.when((F.size(both) == 2) & marked, F.get(both, F.lit(0)))


def json_kind(v: Column) -> Column:
    """The variant's type name: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN, VOID, OBJECT<..>, ARRAY<..>."""
    return F.schema_of_variant(v)


def is_json_string(v: Column) -> Column:
    return F.coalesce(json_kind(v) == F.lit("STRING"), F.lit(False))


_INTEGRAL_OR_FLOAT = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def is_json_number(v: Column) -> Column:
    kind = json_kind(v)
    return F.coalesce(kind.isin(*_INTEGRAL_OR_FLOAT) | kind.startswith("DECIMAL"), F.lit(False))


def is_json_null(v: Column) -> Column:
    """Present and JSON null."""
    return F.coalesce(json_kind(v) == F.lit("VOID"), F.lit(False))


def field(v: Column, path: str) -> Column:
    """The sub-variant at a JSON path, NULL when absent or when ``v`` is not an object."""
    return F.try_variant_get(v, path, "variant")


def string_at(v: Column, path: str = "$") -> Column:
    """The value at ``path`` when it is a JSON string, else NULL."""
    sub = v if path == "$" else field(v, path)
    return F.when(is_json_string(sub), F.try_variant_get(sub, "$", "string"))


def text_at(v: Column, path: str) -> Column:
    """The value at ``path`` as text whatever its JSON type (strings unquoted), NULL when null or absent."""
    return F.try_variant_get(v, path, "string")


def array_of(v: Column) -> Column:
    """The elements of a JSON array as variants, NULL when ``v`` is not an array."""
    return F.try_variant_get(v, "$", "array<variant>")
