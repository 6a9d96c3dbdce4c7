"""Typed access to untrusted JSON payloads.

Payloads are parsed once into a VARIANT so that a field can be told apart
when it is missing, JSON null, a number, or text that merely looks like one.
Everything stays in JVM expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Variant type names that hold a JSON integer (no fraction, no exponent).
INTEGER_KINDS = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def _lone_object(text: Column) -> Column:
    """True if the text, when it begins with a valid object, must also end with it: its only closing brace comes last."""
    return text.startswith("{") & (F.locate("}", text) == F.length(text))


def with_parsed(df: DataFrame, text_col: str, out: str = "_doc") -> DataFrame:
    """Adds ``out``, the VARIANT of ``text_col``, parsed exactly once per row; null when the whole text is not one valid JSON value.

    The parser stops after the first value, so a text that may go on is read as
    the first entry of an array: anything after the value then spoils the array.

    The parse sits behind a one-element generator.  Without that boundary
    the optimizer substitutes the parse into every pushed-down predicate
    that reads a field, and a row would be parsed once per reference.

    An object may repeat a field, as JSON allows; the last one counts.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text, lone, framed = F.col(text_col), _lone_object(F.col(text_col)), F.col("_framed")
    read = F.try_parse_json(F.when(lone, text).otherwise(F.concat(F.lit("["), text, F.lit(',"end of text"]'))))
    alone = (F.try_variant_get(framed, "$[1]", "string") == "end of text") & F.try_variant_get(framed, "$[2]", "variant").isNull()
    whole = F.when(lone, framed).when(alone, F.try_variant_get(framed, "$[0]", "variant"))
    return once(once(df, _framed=read), **{out: whole}).drop("_framed")


def once(df: DataFrame, **columns: Column) -> DataFrame:
    """Adds columns behind a one-element generator, so that they are computed once however often they are read."""
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))


def field(doc: Column, name: str) -> Column:
    """The field ``name`` of an object as a VARIANT; SQL null when absent."""
    return F.try_variant_get(doc, f"$.{name}", "variant")


def kind(v: Column) -> Column:
    """Type name of a VARIANT value, e.g. ``BIGINT``, ``STRING``, ``VOID`` (JSON null), ``OBJECT<...>``."""
    return F.schema_of_variant(v)


def is_object(doc: Column) -> Column:
    return F.coalesce(kind(doc).startswith("OBJECT"), F.lit(False))


def is_integer(v: Column) -> Column:
    return F.coalesce(kind(v).isin(INTEGER_KINDS), F.lit(False))


def is_number(v: Column) -> Column:
    return F.coalesce(names_number(kind(v)), F.lit(False))


def names_number(kind: Column) -> Column:
    """Whether a type name is that of a JSON number."""
    return kind.isin(INTEGER_KINDS + ["FLOAT", "DOUBLE"]) | kind.startswith("DECIMAL")


def is_string(v: Column) -> Column:
    return F.coalesce(kind(v) == "STRING", F.lit(False))


def as_string(v: Column) -> Column:
    return F.try_variant_get(v, "$", "string")


def integer_or_digits(v: Column, to: str = "bigint") -> Column:
    """Value of a JSON integer or of a string of ASCII digits, cast to ``to``; else null."""
    return whole_number(kind(v), as_string(v), to)


def whole_number(kind: Column, text: Column, to: str = "bigint") -> Column:
    """``integer_or_digits`` of a value whose type name and text are columns already."""
    return F.when(kind.isin(INTEGER_KINDS) | ((kind == "STRING") & text.rlike(r"^[0-9]+$")), text.try_cast(to))
