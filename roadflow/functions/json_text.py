"""Strict JSON checks on message and file text, with Spark's variant type.

``try_parse_json`` gives exact JSON types (strings, numbers, objects, arrays, null) and
rejects truncated text and trailing commas, but it accepts trailing text after the first
value and rejects the bare tokens ``NaN``, ``Infinity`` and ``-Infinity``. Two steps fix
both: the text is wrapped as ``[ text, marker ]``, with a checksum of the text as
marker, and must parse as an array of one value and that marker (so nothing can close
the array early or follow the value). When the plain parse fails, bare non-finite tokens
outside string literals can be rewritten to an out-of-range number before a second parse.
They stay numbers of the document, and read as infinities that later become null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The parts of a JSON text: string literals, bare non-finite tokens, and all else. Taken from
# the left, no token inside a string or glued to a number is mistaken for a bare one.
_JSON_PARTS = r'(?s)"(?:[^"\\]++|\\.)*+"|(?<![\w.+-])(?:NaN|-?Infinity)(?![\w.+-])|[^"NI-]++|.'
_NON_FINITE = ("NaN", "Infinity", "-Infinity")

_NUMBER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def with_single_value(df: DataFrame, text: str, out: str, non_finite: bool = True) -> DataFrame:
    """Adds ``out``: the variant of the text column when it holds exactly one JSON value.

    ``non_finite`` admits bare NaN and infinities as numbers.

    Built in stages that each reference earlier columns once, so the parse runs once
    per row and the generated code stays small.
    """
    marker = F.sha2(F.col(text), 256)
    wrapped = F.concat(F.lit("["), F.col(text), F.lit(',"'), marker, F.lit('"]'))
    doc = F.try_parse_json(wrapped)
    if non_finite:
        parts = F.transform(F.regexp_extract_all(wrapped, F.lit(_JSON_PARTS), F.lit(0)), lambda part: F.when(part.isin(*_NON_FINITE), "1e999").otherwise(part))
        bare = F.col(text).contains("NaN") | F.col(text).contains("Infinity")
        doc = F.coalesce(doc, F.when(bare, F.try_parse_json(F.array_join(parts, ""))))
    tmp = f"_{out}_values"
    staged = df.withColumn(tmp, F.try_variant_get(doc, "$", "array<variant>"))
    marked = F.try_variant_get(F.try_element_at(F.col(tmp), F.lit(2)), "$", "string") == marker
    return staged.withColumn(out, F.when((F.size(F.col(tmp)) == 2) & marked, F.col(tmp)[0])).drop(tmp)


def plan_barrier(df: DataFrame) -> DataFrame:
    """The same rows behind a one-row generator.

    Filters on columns derived from a parsed document would otherwise be pushed below
    the staged projections with every derived expression inlined, re-parsing the
    document several times per row inside one oversized generated function. Filters
    cannot move below a generator's output, so the parse stays computed once.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(f"`{c}`") for c in df.columns]))))


def json_type(v: Column) -> Column:
    """Type name of a variant value ('STRING', 'BIGINT', 'OBJECT<...>', 'VOID' ...)."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    return F.coalesce(json_type(v).startswith("OBJECT"), F.lit(False))


def is_array(v: Column) -> Column:
    return F.coalesce(json_type(v).startswith("ARRAY"), F.lit(False))


def field(obj: Column, key: str) -> Column:
    """The variant value of ``key`` in an object; SQL null when the key is absent."""
    return F.try_variant_get(obj, f"$.{key}", "variant")


def is_number_type(t: Column) -> Column:
    """Whether a variant type name is a JSON number."""
    return F.coalesce(t.isin(*_NUMBER_TYPES) | t.startswith("DECIMAL"), F.lit(False))


def finite(x: Column) -> Column:
    """The double when finite, else null."""
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def decoded_text(value: Column) -> Column:
    """Message bytes as UTF-8 text, invalid bytes replaced by U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))
