"""Reading fields of schemaless JSON documents held as VARIANT.

A missing key and an explicit JSON null must stay apart: a missing key takes a
default while a null is an error or the text 'None'.  ``try_variant_get`` with
type ``variant`` is SQL NULL only for a missing key; a JSON null is a VARIANT
whose type is VOID.

Type tests work on the type name that ``schema_of_variant`` gives ('BIGINT',
'DECIMAL(5,1)', 'OBJECT<...>', 'VOID', ...), computed once per field, with
'ABSENT' standing for a missing key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Signed ASCII integer text, white space allowed around it.
INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"
INTEGER_CAPTURE = r"^\s*([+-]?[0-9]+)\s*$"

_NUMBER_NAMES = r"^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL|DOUBLE|FLOAT)"
_INTEGER_NAMES = r"^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL\(\d+,0\))$"


def field(doc: Column, path: str) -> Column:
    """The VARIANT at ``path`` ('$.white.rating'); NULL when a step is missing."""
    return F.try_variant_get(doc, path, "variant")


def type_name(value: Column) -> Column:
    """Type name of a VARIANT value, 'ABSENT' for a missing key, 'VOID' for JSON null."""
    return F.when(value.isNull(), F.lit("ABSENT")).otherwise(F.schema_of_variant(value))


def is_absent(name: Column) -> Column:
    return name == "ABSENT"


def is_null(name: Column) -> Column:
    return name == "VOID"


def is_object(name: Column) -> Column:
    return name.startswith("OBJECT")


def is_array(name: Column) -> Column:
    return name.startswith("ARRAY")


def is_string(name: Column) -> Column:
    return name == "STRING"


def is_boolean(name: Column) -> Column:
    return name == "BOOLEAN"


def is_number(name: Column) -> Column:
    return name.rlike(_NUMBER_NAMES)


def json_type(value: Column, written: Column | None = None) -> Column:
    """JSON type of a VARIANT: absent, null, object, array, string, integer, decimal, boolean.

    'integer' is a number written without fraction or exponent.  A VARIANT drops
    the fraction of 1500.0, so ``written`` gives the number's text where that matters.
    """
    name = type_name(value)
    has_fraction = F.lit(False) if written is None else F.coalesce(written.rlike("[.eE]"), F.lit(False))
    return (
        F.when(is_absent(name), F.lit("absent"))
        .when(is_null(name), F.lit("null"))
        .when(is_object(name), F.lit("object"))
        .when(is_array(name), F.lit("array"))
        .when(is_string(name), F.lit("string"))
        .when(is_boolean(name), F.lit("boolean"))
        .when(name.rlike(_INTEGER_NAMES) & ~has_fraction, F.lit("integer"))
        .otherwise(F.lit("decimal"))
    )


def number(value: Column, dtype: str = "decimal(38,6)") -> Column:
    """Numeric value of a VARIANT number, NULL when it is not one or does not fit."""
    return F.try_variant_get(value, "$", dtype)


def as_string(value: Column) -> Column:
    """A string as is; any other value as its compact JSON text."""
    return F.try_variant_get(value, "$", "string")


def json_text(value: Column, absent: str | None) -> Column:
    """Text of a field: a string as is, null as 'None', other values as compact JSON."""
    return (
        F.when(value.isNull(), F.lit(absent))
        .when(F.is_variant_null(value), F.lit("None"))
        .otherwise(as_string(value))
    )


def _number_by_value(token: Column) -> Column:
    """One spelling for equal numbers (1500, 1500.0, 15e2); any other token as is.

    Both forms together tell apart numbers of up to 20 digits before and 18 after the point.
    """
    real = token.try_cast("double")
    exact = F.coalesce(token.try_cast("decimal(38,18)").cast("string"), F.lit(""))
    return F.when(real.isNull(), token).otherwise(F.concat(exact, F.lit("~"), (real + F.lit(0.0)).cast("string")))


def _by_value(text: Column) -> Column:
    """JSON text in which equal numbers are spelt alike; text inside strings stays."""
    # Without escaped quotes, every second piece between quotes is the inside of a string.
    plain = F.replace(F.replace(text, F.lit("\\\\"), F.lit("\\u005c")), F.lit('\\"'), F.lit("\\u0022"))
    marks = r"(?<=[\[\]{},:])|(?=[\[\]{},:])"
    return F.array_join(
        F.transform(
            F.split(plain, '"', -1),
            lambda piece, i: F.when(i % 2 == 1, piece).otherwise(
                F.array_join(F.transform(F.split(piece, marks, -1), _number_by_value), "")
            ),
        ),
        '"',
    )


def same_json(a: Column, b: Column) -> Column:
    """True when two VARIANTs are equal JSON values, whatever their key order or number spelling."""
    left, right = F.to_json(a), F.to_json(b)
    return (left == right) | (_by_value(left) == _by_value(right))


def is_falsy(value: Column, name: Column) -> Column:
    """Falsy JSON values: absent, null, false, zero, '' and the empty array."""
    return (
        is_absent(name)
        | is_null(name)
        | (is_boolean(name) & ~F.coalesce(F.try_variant_get(value, "$", "boolean"), F.lit(True)))
        | (is_number(name) & (F.try_variant_get(value, "$", "double") == 0))
        | (is_string(name) & (as_string(value) == ""))
        | (name.startswith("ARRAY<VOID") & (F.array_size(F.try_variant_get(value, "$", "array<variant>")) == 0))
    )
