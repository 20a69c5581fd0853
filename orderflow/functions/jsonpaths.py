"""JSON payloads as Spark variants: parse once, read typed members.

Payload text is parsed with ``try_parse_json`` into a ``VARIANT`` (binary,
self-describing), so each member read is a cheap lookup instead of another
text parse. A JSON ``null`` member is a variant null, distinct from an absent
member (SQL NULL); ``member_is_null`` treats both as null.

Typed reads follow the order rules: integers and numeric text convert to
``bigint`` with fractions rounded half up; money converts to
``decimal(10,2)`` rounded half up and must fit; times must be text and are
converted to UTC wall time. Anything else reads as NULL, never as an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderflow.functions.timefmt import utc_from_text


def parse(text: Column | str) -> Column:
    """Text to variant; NULL for invalid JSON (truncated, NaN, anything after the value).

    Where an object repeats a name, the last value counts (see ``session.ensure_utc``).

    Spark's parser stops after the first value. The text is therefore parsed as
    the first of two array elements: text after the value shows as a wrong
    second element or as a third one.
    """
    text = F.col(text) if isinstance(text, str) else text
    seal = F.md5(text)
    both = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), seal, F.lit('"]')))
    whole = (F.try_variant_get(both, "$[1]", "string") == seal) & F.try_variant_get(both, "$[2]", "variant").isNull()
    return F.when(whole, F.try_variant_get(both, "$[0]", "variant"))


def member(v: Column, path: str) -> Column:
    """The value at ``path`` as a variant; SQL NULL when the path is absent."""
    return F.try_variant_get(v, path, "variant")


def member_is_null(v: Column, path: str) -> Column:
    """True when ``path`` is absent or holds JSON null."""
    m = member(v, path)
    return m.isNull() | F.is_variant_null(m)


def object_member(v: Column, path: str) -> Column:
    """The value at ``path`` when it is a JSON object, else SQL NULL."""
    m = member(v, path)
    return F.when(is_object(m), m)


def kind(v: Column) -> Column:
    """JSON kind of a variant: OBJECT, ARRAY, STRING, BIGINT, DECIMAL, DOUBLE, BOOLEAN, VOID."""
    return F.substring_index(F.substring_index(F.schema_of_variant(v), "<", 1), "(", 1)


def is_object(v: Column) -> Column:
    """True for a JSON object: only an object converts to a struct (here an
    empty one), which needs no walk over the object's members."""
    return F.try_variant_get(v, "$", "struct<>").isNotNull()


def is_string(v: Column) -> Column:
    return F.coalesce(kind(v) == F.lit("STRING"), F.lit(False))


# Variant kinds a number may be read from: JSON numbers and text.
NUMBER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT", "DECIMAL", "FLOAT", "DOUBLE", "STRING")


def long_value(m: Column) -> Column:
    """A variant read as an integer: numbers or numeric text, halves rounded up."""
    return F.when(kind(m).isin(*NUMBER_KINDS), F.try_variant_get(m, "$", "decimal(38,0)")).try_cast("bigint")


def money_value(m: Column) -> Column:
    """A variant read as ``decimal(10,2)``, halves rounded up; NULL if it does not fit."""
    return F.when(kind(m).isin(*NUMBER_KINDS), F.try_variant_get(m, "$", "decimal(10,2)"))


def utc_time_value(m: Column) -> Column:
    """A variant read as ISO-8601 text and converted to a UTC wall time."""
    return utc_from_text(F.when(is_string(m), F.try_variant_get(m, "$", "string")))


def is_null_value(m: Column) -> Column:
    """True for an absent member (SQL NULL) or a JSON null."""
    return m.isNull() | F.is_variant_null(m)


def as_long(v: Column, path: str) -> Column:
    """Integer member: JSON numbers or numeric text, fractions rounded half up."""
    return long_value(member(v, path))


def as_money(v: Column, path: str) -> Column:
    """Money member as ``decimal(10,2)``, rounded half up; NULL if it does not fit."""
    return money_value(member(v, path))


def as_text(v: Column, path: str) -> Column:
    """A string member as text; other kinds as their JSON text; NULL if absent or null."""
    m = member(v, path)
    return (
        F.when(m.isNull() | F.is_variant_null(m), F.lit(None).cast("string"))
        .when(is_string(m), F.try_variant_get(m, "$", "string"))
        .otherwise(F.to_json(m))
    )
