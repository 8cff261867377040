"""Column expressions that read loosely typed JSON messages.

Each message is parsed once with ``from_json`` into a struct whose fields are
``VARIANT``. A variant keeps the JSON type of every value, so one parse tells
an absent key (SQL NULL) from a JSON null (variant null), and a JSON string
from a number, boolean, object or array. Typed ``from_json`` fields cannot do
this: one mistyped flag nulls the whole record.

The text is wrapped as ``[value]`` before parsing. A message is one complete
JSON object exactly when the wrapped text is an array of one object and the
text ends with ``}``: a top-level array, scalar or ``null`` yields no object,
and a second value or trailing text breaks the array.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Strict JSON: no single quotes, NaN/Infinity, unquoted names or leading zeros.
STRICT_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
}

# JSON white space that may follow the closing brace.
JSON_WHITESPACE = " \t\n\r"

_NUMBER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def parse_object(value: Column | str, keys: Iterable[str]) -> Column:
    """Parse a JSON text into ``array<struct<key: variant, ...>>`` (see module doc)."""
    schema = T.ArrayType(T.StructType([T.StructField(k, T.VariantType()) for k in keys]))
    wrapped = F.concat(F.lit("["), _col(value), F.lit("]"))
    return F.from_json(wrapped, schema, STRICT_JSON_OPTIONS)


def is_single_object(value: Column | str, parsed: Column) -> Column:
    """True when ``value`` is exactly one JSON object (given its ``parse_object``)."""
    value = _col(value)
    # "{...}]{}" passes as an array's only element; as a field's value it does not parse.
    # Few messages hold such brackets, so few are parsed again.
    as_field = F.from_json(F.concat(F.lit('{"m":'), value, F.lit("}")), _text_of("m"), STRICT_JSON_OPTIONS)
    whole = ~F.contains(value, F.lit("]")) | ~F.rlike(value, F.lit(r"\}\s*\]")) | as_field["m"].isNotNull()
    return F.coalesce(
        (F.size(parsed) == 1)
        & whole
        & F.get(parsed, 0).isNotNull()
        & F.endswith(F.rtrim(value, F.lit(JSON_WHITESPACE)), F.lit("}")),
        F.lit(False),
    )


def json_type(v: Column) -> Column:
    """Type name of a parsed variant value, as ``schema_of_variant`` spells it."""
    return F.schema_of_variant(v)


def is_present(v: Column) -> Column:
    """The key exists in the object (its value may be JSON null)."""
    return v.isNotNull()


def is_string(t: Column) -> Column:
    return t == F.lit("STRING")


def is_number(t: Column) -> Column:
    return t.isin(*_NUMBER_TYPES) | t.startswith("DECIMAL")


def as_text(v: Column, t: Column, value: Column, key: str) -> Column:
    """JSON string as text, a number as the message ``value`` spells it; anything else is null."""
    return F.when(is_string(t), F.variant_get(v, "$", "string")).when(is_number(t), number_text(value, key))


def number_text(value: Column, key: str) -> Column:
    """The number under a top-level key as it was sent, such as ``5.0`` or ``1e3``.

    Parsers give numbers in their own spelling, but leave strings alone: numbers under this
    name are put in quotes first. Inside a JSON string the name's own quotes are escaped, so
    nothing matches there.
    """
    name = re.escape(json.dumps(key, ensure_ascii=False))
    quoted = F.regexp_replace(value, rf"({name}\s*:\s*)(-?[0-9][0-9.eE+\-]*)", '$1"$2"')
    return F.from_json(quoted, _text_of(key), STRICT_JSON_OPTIONS)[key]


def _text_of(key: str) -> T.StructType:
    return T.StructType().add(key, T.StringType())


def as_double(v: Column, t: Column) -> Column:
    """A JSON number as a double; strings, booleans and the rest are null."""
    return F.when(is_number(t), F.variant_get(v, "$", "double"))


def as_flag(v: Column, t: Column) -> Column:
    """A JSON boolean; the string 'true' and numbers are null."""
    return F.when(t == F.lit("BOOLEAN"), F.variant_get(v, "$", "boolean"))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
