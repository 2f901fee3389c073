"""Message codecs: bytes to text, JSON and CSV in both directions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, functions as F, types as T


def utf8_text(c: Column | str) -> Column:
    """Message bytes decoded as UTF-8 text."""
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("string")


def is_json_object(text: Column) -> Column:
    """True when the text is exactly one well-formed JSON object.

    False for arrays, scalars, truncated text, single-quoted text, and an object
    with anything after it: in brackets, the text must be a list of one element.
    """
    listed = F.concat(F.lit("["), text, F.lit("]"))
    return F.coalesce(F.json_object_keys(text).isNotNull() & F.try_parse_json(listed).isNotNull()
                      & (F.json_array_length(listed) == 1), F.lit(False))


def is_json_number(text: Column, field: str) -> Column:
    """True when a field of a JSON object is a number, not text holding one."""
    value = F.try_variant_get(F.try_parse_json(text), f"$.{field}", "variant")
    return F.coalesce(F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)"), F.lit(False))


def decode_json_text(text: Column, fields: Sequence[str]) -> Column:
    """Parse a JSON object into a struct of text fields.

    Strings keep their exact characters, numbers come out as their shortest
    decimal text, missing fields and JSON null are null, extra fields are
    ignored.  Anything that is not one JSON object gives a struct of nulls.
    """
    schema = T.StructType([T.StructField(f, T.StringType(), True) for f in fields])
    null_struct = F.struct(*[F.lit(None).cast("string").alias(f) for f in fields])
    return F.when(is_json_object(text), F.from_json(text, schema)).otherwise(null_struct)


def decode_json(text: Column, schema: T.StructType) -> Column:
    """Parse a JSON object into a typed struct; null when it is not a JSON object."""
    return F.when(is_json_object(text), F.from_json(text, schema))


def encode_json(*cols: Column) -> Column:
    """Serialize named columns as one JSON object, writing nulls as JSON null."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})


def encode_csv_line(*cols: Column) -> Column:
    """Join values by commas, unquoted, with a missing value as empty text.

    Unlike ``concat_ws`` a null does not shift later fields.
    """
    return F.concat_ws(",", *[F.coalesce(c.cast("string"), F.lit("")) for c in cols])


def split_csv_line(text: Column) -> Column:
    """Split an unquoted CSV line on commas, keeping empty trailing fields."""
    return F.split(text, ",", -1)


def csv_field(fields: Column, position: int) -> Column:
    """The 1-based field of a split line, null when the line is shorter."""
    return F.try_element_at(fields, F.lit(position))
