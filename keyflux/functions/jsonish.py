"""Column expressions over loosely written JSON object text.

Raw message values are JSON objects written by many device firmwares:
keys may be unquoted, strings may use single quotes, a key may repeat (the
last occurrence wins), and some values are not objects at all.  The text is
parsed once into a ``map<string,string>`` whose values keep the text of
each field: a string's content, a number as written, and nested objects or
arrays as compact JSON.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOOSE_JSON_OPTIONS = {
    "allowUnquotedFieldNames": "true",
    "allowSingleQuotes": "true",
    "mode": "PERMISSIVE",
}

# Text of a signed decimal integer: optional sign, then digits.
INTEGER_TEXT = r"\A[+-]?[0-9]+\z"
# A number in value position, after any strings, bare words and marks; a number is turned into a marked
# string before parsing, which keeps its text, and the mark tells it from a string afterwards.
NUMBER_MARK = "\uf8f5"
NUMBER_VALUE = (r"""\G((?:"[^"\\]*+(?:\\.[^"\\]*+)*+"|'[^'\\]*+(?:\\.[^'\\]*+)*+'|[\p{L}_$][\w$]*+|[^"'\w$-]++)*+)"""
                r"""(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=\s*[,}\]])""")
# Closes the array that a text is parsed in; anything after the object but white space keeps it from being read.
END_MARK = f'{{"{NUMBER_MARK}end":"1"}}'
INT32_MIN, INT32_MAX = -(2 ** 31), 2 ** 31 - 1


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def json_object(text, numbers_as_written: bool = False) -> Column:
    """``map<string,string>`` of the top-level entries when ``text`` is exactly one JSON object, else null.

    Surrounding white space is ignored.  Blank text, syntax errors, truncated
    text, top-level arrays, numbers, strings and ``null`` give null, and so
    does anything after the object: the text is parsed as the first of two
    elements of a JSON array, and the second must be found where the text ends.
    ``{}`` gives an empty map.  Repeated keys stay in the map in text order, so lookups
    go through :func:`json_field`, which takes the last value.

    Whole numbers keep their text.  Others may be rewritten (``1.50`` to ``1.5``)
    unless ``numbers_as_written``, which marks every number before parsing and
    costs about as much again; lookups remove the mark.
    """
    t = _col(text)
    body = F.regexp_replace(t, NUMBER_VALUE, f'$1"{NUMBER_MARK}$2"') if numbers_as_written else t
    parsed = F.from_json(F.concat(F.lit("["), body, F.lit(f",{END_MARK}]")), "array<map<string,string>>", LOOSE_JSON_OPTIONS)
    closed = (F.size(parsed) == 2) & F.map_contains_key(F.try_element_at(parsed, F.lit(2)), F.lit(f"{NUMBER_MARK}end"))
    return F.when(t.rlike(r"\}\s*\z") & closed, F.try_element_at(parsed, F.lit(1)))


def json_field(obj: Column, key: str) -> Column:
    """Text of the last occurrence of ``key`` in a parsed object; null when missing or JSON null.

    Built from array functions only (no lambdas), so it stays inside
    whole-stage code generation.
    """
    return json_field_of(obj, F.lit(key))


def json_key_count(obj: Column) -> Column:
    """Number of distinct top-level keys; 0 when the text was not a JSON object."""
    return F.coalesce(F.size(F.array_distinct(F.map_keys(obj))), F.lit(0))


def json_last_entries(obj: Column) -> Column:
    """``array<struct<key,value>>`` with one entry per distinct key, holding that key's last value."""
    return F.transform(
        F.array_distinct(F.map_keys(obj)),
        lambda k: F.struct(k.alias("key"), json_field_of(obj, k).alias("value")),
    )


def _last_value(obj: Column, key: Column) -> Column:
    keys = F.map_keys(obj)
    from_end = F.array_position(F.reverse(keys), key)
    return F.when(from_end > 0, F.try_element_at(F.map_values(obj), (F.size(keys) - from_end + 1).cast("int")))


def json_field_of(obj: Column, key: Column) -> Column:
    value = _last_value(obj, key)
    inner = F.regexp_replace(value, f'"{NUMBER_MARK}([^"]*)"', "$1")
    return F.when(F.contains(value, F.lit(NUMBER_MARK)), F.ltrim(inner, F.lit(NUMBER_MARK))).otherwise(value)


def json_string_field(obj: Column, key: str) -> Column:
    """As :func:`json_field`, but null where the value is a number."""
    value = _last_value(obj, F.lit(key))
    return F.when(~F.startswith(value, F.lit(NUMBER_MARK)), json_field(obj, key))


def int32_from_text(text: Column) -> Column:
    """The 32-bit integer written in ``text`` (optional sign, digits only), else null."""
    as_long = F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))
    return F.when(as_long.between(INT32_MIN, INT32_MAX), as_long.try_cast("int"))
