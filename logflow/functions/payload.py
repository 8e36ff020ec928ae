"""Payload decoding and JSON parsing as column expressions (all JVM-side, inside whole-stage codegen)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def decode_text(binary: Column | str) -> Column:
    """Bytes decoded as UTF-8; each invalid byte sequence becomes U+FFFD; null stays null."""
    col = F.col(binary) if isinstance(binary, str) else binary
    return F.make_valid_utf8(col.cast("string"))


def is_valid_utf8(binary: Column | str) -> Column:
    col = F.col(binary) if isinstance(binary, str) else binary
    return F.is_valid_utf8(col.cast("string"))


def parse_document(text: Column) -> Column:
    """Parse text as exactly one JSON value, wrapped in a one-element array variant.

    Spark's JSON parser stops after the first complete value, so ``{"a":1} x`` would otherwise pass.
    Wrapping the text in ``[...]`` makes most trailing content a syntax error, and a hash of the text
    as the last element shows that the parser reached the end (``{"a":1}] x`` would close the array
    early). Duplicate keys (at any depth) make the parse fail too. The result is null when the text is
    not valid JSON. Read the value with paths that start at ``$[0]``.
    """
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")))


def is_single_object(text: Column, document: Column) -> Column:
    """True when ``document`` (from :func:`parse_document`) holds exactly one JSON object."""
    return (
        document.isNotNull()
        & text.rlike(r"^[ \t\r\n]*\{")
        & F.coalesce(F.try_variant_get(document, "$[1]", "long") == F.xxhash64(text), F.lit(False))
        & F.try_variant_get(document, "$[2]", "variant").isNull()
    )


def key_path(key: str) -> str:
    """Variant path of a top-level key of the wrapped document."""
    if "'" in key or "\\" in key:
        raise ValueError(f"unsupported character in payload key {key!r}")
    return f"$[0]['{key}']"


def field_variant(document: Column, key: str) -> Column:
    """The value of top-level ``key`` as a variant: SQL null when absent, variant null for JSON null."""
    return F.try_variant_get(document, key_path(key), "variant")


def object_fields(document: Column, keys: list[str]) -> Column:
    """The values of several top-level keys as a struct of variants, found in one pass over the object."""
    members = ", ".join(f"`{key.replace('`', '``')}`: variant" for key in keys)
    return F.try_variant_get(document, "$[0]", f"struct<{members}>")


def json_type(value: Column) -> Column:
    """JSON type name of a variant value: string, number, boolean, null, object or array."""
    tag = F.schema_of_variant(value)
    return (
        F.when(value.isNull(), F.lit(None))
        .when(tag == "STRING", "string")
        .when(tag == "BOOLEAN", "boolean")
        .when(tag == "VOID", "null")
        .when(tag.startswith("OBJECT"), "object")
        .when(tag.startswith("ARRAY"), "array")
        .otherwise("number")
    )


def object_value(document: Column) -> Column:
    """The JSON object of a wrapped document as a variant."""
    return F.try_variant_get(document, "$[0]", "variant")


def explode_keys(df: DataFrame, obj: str) -> DataFrame:
    """One row per top-level key of the variant object column ``obj``: adds ``key`` and ``value``."""
    spark = df.sparkSession
    return df.lateralJoin(spark.tvf.variant_explode(F.col(obj).outer())).drop("pos")
