"""Field conversions of the route specification, as guarded column expressions.

Every conversion takes a field as a variant (``None`` when the key is absent, a variant null for a
JSON null) and yields the stored value plus a flag telling whether the present value converts.
The guards matter: unguarded, Spark would turn JSON ``true`` into 1 and cast ``" 7"`` to 7.

Kinds and their rules:

- ``time``: a JSON string starting with ``digits-digits-digits digits:digits:digits``; stored as given.
- ``str``: JSON strings only.
- ``int`` / ``long``: a JSON number truncated toward zero, or a string of an optional sign and digits,
  within 32 / 64 bits; stored as BIGINT.
- ``double``: a number, or a string reading as a finite decimal number, blanks around it allowed.
- ``text``: any value as text: strings as given, numbers in shortest form, objects and arrays as
  compact JSON with sorted keys, booleans, and ``null`` for a JSON null.
- ``textint``: a whole JSON number, or a string of an optional sign and digits, within 32 bits.
- ``node_step``: a string holding ``_``: the part before the first ``_``, plus ``step`` (the rest).
- ``team_question``: ``b`` or ``a|b`` in digits: ``b``, plus ``team_question_id`` (``a`` or null).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Leading shape of a time text: digits-digits-digits digits:digits:digits (ASCII digits only).
TIME_PREFIX = r"^[0-9]+-[0-9]+-[0-9]+ [0-9]+:[0-9]+:[0-9]+"
# An optional sign and ASCII digits, nothing else.
WHOLE_NUMBER_TEXT = r"^[+-]?[0-9]+\z"
# A decimal number with optional exponent, blanks allowed around it.
DECIMAL_NUMBER_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"
# Question reference: digits, or digits|digits.
TEAM_QUESTION_TEXT = r"^[0-9]+(\|[0-9]+)?\z"

STRING_KINDS = ("time", "str", "text", "node_step")
INTEGER_KINDS = ("int", "long", "textint", "team_question")
KINDS = ("time", "str", "int", "long", "double", "text", "textint", "node_step", "team_question")


def stored_type(kind: str) -> T.DataType:
    if kind in STRING_KINDS:
        return T.StringType()
    if kind in INTEGER_KINDS:
        return T.LongType()
    if kind == "double":
        return T.DoubleType()
    raise ValueError(f"unknown field kind {kind!r}")


@dataclass(frozen=True)
class Converted:
    """Result of converting one present, non-null field value."""

    value: Column
    ok: Column
    extra: Column | None = None  # step or team_question_id


@dataclass(frozen=True)
class FieldValue:
    """One payload field: ``variant`` (null when absent), its type ``tag`` and its string cast ``text``.

    ``tag`` is ``schema_of_variant`` of the value (``STRING``, ``BIGINT``, ``DECIMAL(p,s)``, ``DOUBLE``,
    ``BOOLEAN``, ``VOID`` for a JSON null, ``OBJECT<...>``, ``ARRAY<...>``).
    """

    variant: Column
    tag: Column
    text: Column

    @staticmethod
    def of(variant: Column) -> "FieldValue":
        return FieldValue(variant, F.schema_of_variant(variant), F.try_variant_get(variant, "$", "string"))

    @property
    def is_string(self) -> Column:
        return self.tag == "STRING"

    @property
    def is_number(self) -> Column:
        return (self.tag == "BIGINT") | (self.tag == "DOUBLE") | self.tag.startswith("DECIMAL")


def _is_finite(d: Column) -> Column:
    return d.isNotNull() & ~F.isnan(d) & (F.abs(d) != F.lit(float("inf")))


def convert_integer(f: FieldValue, sql_type: str) -> Converted:
    as_number = F.try_variant_get(f.variant, "$", sql_type)
    as_text = F.when(f.text.rlike(WHOLE_NUMBER_TEXT), f.text.try_cast(sql_type))
    value = F.when(f.is_number, as_number).when(f.is_string, as_text).cast("bigint")
    return Converted(value, value.isNotNull())


def convert_textint(f: FieldValue) -> Converted:
    whole = F.when(f.tag == "BIGINT", F.try_variant_get(f.variant, "$", "int"))
    from_text = F.when(f.is_string & f.text.rlike(WHOLE_NUMBER_TEXT), f.text.try_cast("int"))
    value = F.coalesce(whole, from_text).cast("bigint")
    return Converted(value, value.isNotNull())


def convert_double(f: FieldValue) -> Converted:
    from_number = F.when(f.is_number, F.try_variant_get(f.variant, "$", "double"))
    from_text = F.when(f.is_string & f.text.rlike(DECIMAL_NUMBER_TEXT), f.text.try_cast("double"))
    value = F.coalesce(from_number, from_text)
    ok = _is_finite(value)
    return Converted(F.when(ok, value), ok)


def convert_time(f: FieldValue) -> Converted:
    ok = F.coalesce(f.is_string & f.text.rlike(TIME_PREFIX), F.lit(False))
    return Converted(F.when(ok, f.text), ok)


def convert_str(f: FieldValue) -> Converted:
    ok = F.coalesce(f.is_string, F.lit(False))
    return Converted(F.when(ok, f.text), ok)


def convert_text(f: FieldValue) -> Converted:
    value = F.when(F.is_variant_null(f.variant), F.lit("null")).otherwise(f.text)
    return Converted(value, value.isNotNull())


def convert_node_step(f: FieldValue) -> Converted:
    text = f.text
    ok = F.coalesce(f.is_string & text.contains("_"), F.lit(False))
    node = F.substring_index(text, "_", 1)
    step = F.substring(text, F.length(node) + 2, F.lit(2_147_483_647))
    return Converted(F.when(ok, node), ok, F.when(ok, step))


def convert_team_question(f: FieldValue) -> Converted:
    text = f.text
    parts = F.split(text, r"\|", 2)
    has_team = F.size(parts) == 2
    question = F.when(has_team, F.get(parts, 1)).otherwise(text).try_cast("bigint")
    team = F.when(has_team, F.get(parts, 0).try_cast("bigint"))
    shape = f.is_string & text.rlike(TEAM_QUESTION_TEXT)
    ok = F.coalesce(shape & question.isNotNull() & (~has_team | team.isNotNull()), F.lit(False))
    return Converted(F.when(ok, question), ok, F.when(ok, team))


def convert(kind: str, f: FieldValue) -> Converted:
    if kind == "time":
        return convert_time(f)
    if kind == "str":
        return convert_str(f)
    if kind == "int":
        return convert_integer(f, "int")
    if kind == "long":
        return convert_integer(f, "bigint")
    if kind == "double":
        return convert_double(f)
    if kind == "text":
        return convert_text(f)
    if kind == "textint":
        return convert_textint(f)
    if kind == "node_step":
        return convert_node_step(f)
    if kind == "team_question":
        return convert_team_question(f)
    raise ValueError(f"unknown field kind {kind!r}")


def extra_column(kind: str) -> tuple[str, T.DataType] | None:
    """Column that a kind appends after the route's last field."""
    if kind == "node_step":
        return ("step", T.StringType())
    if kind == "team_question":
        return ("team_question_id", T.LongType())
    return None


def partition_date(time_text: Column) -> Column:
    """``c_date``: the first ten characters of the ``c_time`` text."""
    return F.substring(time_text, 1, 10)
