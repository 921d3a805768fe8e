"""JSON decoding expressions for topic messages.

Two parsers are used on purpose:

* The lenient one (``lenient_object``) reads single-quoted strings, ``\\'``
  escapes and bare ``NaN``, as the producers wrote them.  It parses an object
  into a map from field name to value, so key presence, every field's text and
  its JSON type come out of one parse, and a value that is not a JSON object
  gives null.  The ``json_*`` functions read such values.
* The strict one (``strict_*``) is the variant parser, which accepts standard
  JSON only, as a serving store's ingestion does.

Spark's parsers stop after the first value they find and ignore what follows.
Both therefore read the text as the first element of an array whose second and
last one is a hash of it: where text behind the value ends the array early, adds
to it or breaks it, the hash is not found in its place.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketmood.functions.parsing import INTEGER_TEXT, decimal_text_to_double, integer_text_to_long

LENIENT_JSON_OPTIONS = {
    "allowSingleQuotes": "true",
    "allowBackslashEscapingAnyCharacter": "true",
    "allowNonNumericNumbers": "true",
    "mode": "PERMISSIVE",
}

FIELDS = T.MapType(T.StringType(), T.VariantType())


def utf8_text(c: Column | str) -> Column:
    """Binary as UTF-8 text; invalid sequences become U+FFFD and null stays null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.make_valid_utf8(c.cast("string"))


def _seal(text: Column) -> Column:
    return F.hex(F.xxhash64(text))


def lenient_object(text: Column) -> Column:
    """A text that is one JSON object, as a map of its top-level fields, else null."""
    array = F.concat(F.lit("["), text, F.lit(', {"seal": "'), _seal(text), F.lit('"}]'))
    found = F.from_json(array, T.ArrayType(FIELDS), LENIENT_JSON_OPTIONS)
    sealed = json_text(F.get(found, 1)["seal"]) == _seal(text)
    return F.when((F.size(found) == 2) & sealed, F.get(found, 0))


def json_text(v: Column) -> Column:
    """A string as it is, any other value as its JSON text; JSON null gives null."""
    return F.try_variant_get(v, "$", "string")


def json_string(v: Column) -> Column:
    """A JSON string; other types give null."""
    return F.when(F.schema_of_variant(v) == "STRING", json_text(v))


def json_integer(v: Column) -> Column:
    """A JSON integer of 64 bits; quoted numbers and fractions, ``12.0`` too, give null."""
    return F.when(F.schema_of_variant(v) == "BIGINT", F.try_variant_get(v, "$", "bigint"))


def json_integer_or_digits(v: Column) -> Column:
    """A JSON integer, or a string of digits, as an exact bigint."""
    return F.when(F.schema_of_variant(v).isin("BIGINT", "STRING"), integer_text_to_long(json_text(v)))


def json_number(v: Column) -> Column:
    """A JSON number as double; strings, which stand in quotes in JSON text, and NaN give null."""
    return decimal_text_to_double(F.to_json(v))


def has_field(obj: Column, name: str) -> Column:
    """True when the object has the field, even with a null value."""
    return F.map_contains_key(obj, F.lit(name))


def strict_parse(text: Column) -> Column:
    """Standard JSON as a variant, null when unreadable (no single quotes, no NaN)."""
    found = F.try_parse_json(F.concat(F.lit("["), text, F.lit(', "'), _seal(text), F.lit('"]')))
    return F.when(F.try_variant_get(found, "$[1]", "string") == _seal(text), F.try_variant_get(found, "$[0]", "variant"))


def variant_kind(v: Column, path: str) -> Column:
    """The JSON type name at ``path`` (``STRING``, ``BIGINT``, ``OBJECT<...>``...), null if absent."""
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def strict_object(v: Column) -> Column:
    """True when the variant holds a JSON object."""
    return F.schema_of_variant(v).startswith("OBJECT")


def strict_string(v: Column, path: str) -> Column:
    """The JSON string at ``path``; other types give null."""
    return F.when(variant_kind(v, path) == "STRING", F.try_variant_get(v, path, "string"))


def strict_integer_or_digits(v: Column, path: str) -> Column:
    """A JSON integer or a string of digits at ``path`` as an exact bigint, else null.

    Floats render with a point or exponent and booleans as words, so the text
    test keeps exactly the integers and digit strings.
    """
    text = F.try_variant_get(v, path, "string")
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


_INTEGER_KINDS = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def strict_integer(v: Column, path: str) -> Column:
    """A JSON integer at ``path`` as bigint; strings and fractions give null."""
    kind = variant_kind(v, path)
    is_int = kind.isin(_INTEGER_KINDS) | kind.rlike(r"^DECIMAL\([0-9]+,0\)$")
    return F.when(is_int, F.try_variant_get(v, path, "bigint"))


def strict_number(v: Column, path: str) -> Column:
    """A JSON number at ``path`` as double; strings and other types give null."""
    kind = variant_kind(v, path)
    is_num = kind.isin(_INTEGER_KINDS + ["FLOAT", "DOUBLE"]) | kind.startswith("DECIMAL")
    return F.when(is_num, F.try_variant_get(v, path, "double"))
