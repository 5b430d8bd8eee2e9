"""Column expressions over JSON text, evaluated JVM-side through Spark's variant type.

Payloads are parsed once with ``try_parse_json`` into a variant; fields are then
read by path. Everything here stays inside whole-stage code generation.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def json_path(alias: str) -> str:
    """Variant path of a dotted alias: ``order.id`` -> ``$["order"]["id"]``."""
    return "$" + "".join(f'["{part}"]' for part in alias.split("."))


def parse_object(text: Column) -> Column:
    """Variant of ``text`` when it is a JSON object; null for other JSON values and invalid text."""
    return F.when(F.ltrim(text, F.lit(" \t\r\n")).startswith("{"), F.try_parse_json(text))


def node(doc: Column, alias: str) -> Column:
    """The variant under ``alias``; null when the key is absent, a variant null when it holds JSON null."""
    return F.try_variant_get(doc, json_path(alias), "variant")


def has_key(doc: Column, alias: str) -> Column:
    """True when the key is present, even if it holds JSON null."""
    return node(doc, alias).isNotNull()


def is_scalar(value: Column) -> Column:
    """True for a non-null string, number or boolean variant (objects, arrays and null are not)."""
    kind = F.schema_of_variant(value)
    return (
        value.isNotNull()
        & ~kind.startswith("OBJECT")
        & ~kind.startswith("ARRAY")
        & (kind != F.lit("VOID"))
    )


def first_scalar(doc: Column, aliases: Sequence[str]) -> Column:
    """The variant of the first alias that holds a non-null scalar, else null."""
    candidates = []
    for alias in aliases:
        value = node(doc, alias)
        candidates.append(F.when(is_scalar(value), value))
    return candidates[0] if len(candidates) == 1 else F.coalesce(*candidates)


def as_text(value: Column) -> Column:
    """Text of a scalar variant; numbers become their decimal digits."""
    return F.try_variant_get(value, "$", "string")


def as_double(value: Column) -> Column:
    """A scalar variant as double; numeric text is converted, other text gives null."""
    return F.try_variant_get(value, "$", "double")


def first_string(doc: Column, aliases: Sequence[str]) -> Column:
    """The first alias holding a JSON string (numbers and booleans are skipped)."""
    candidates = []
    for alias in aliases:
        value = node(doc, alias)
        candidates.append(F.when(F.schema_of_variant(value) == F.lit("STRING"), as_text(value)))
    return candidates[0] if len(candidates) == 1 else F.coalesce(*candidates)


def number_as_written(text: Column, key: str, value: Column) -> Column:
    """The digits of a number as the JSON text has them: of all numbers under ``key`` the last that equals ``value``."""
    pattern = '"' + re.escape(key) + r'"\s*:\s*(-?[0-9][0-9.eE+-]*)'
    same = F.filter(F.regexp_extract_all(text, F.lit(pattern), F.lit(1)), lambda x: x.try_cast("double") == as_double(value))
    return F.coalesce(F.try_element_at(same, F.lit(-1)), as_text(value))


def first_present_text(doc: Column, aliases: Sequence[str], source: Column) -> tuple[Column, Column]:
    """(found, text) for the first alias that is present at all, even holding JSON null.

    ``text`` is null when that key holds JSON null; objects and arrays give
    their JSON text. Numbers are given as the JSON text ``source`` has them.
    """
    found = F.lit(False)
    text = F.lit(None).cast("string")
    for alias in reversed(aliases):
        value = node(doc, alias)
        number = F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)")
        own = F.when(number, number_as_written(source, alias, value)).otherwise(as_text(value))
        text = F.when(value.isNotNull(), F.when(~F.is_variant_null(value), own)).otherwise(text)
        found = value.isNotNull() | found
    return found, text


def top_level_keys(doc: Column) -> Column:
    """Sorted, comma-joined distinct top-level keys of an object variant; null otherwise."""
    keys = F.map_keys(F.try_variant_get(doc, "$", "map<string,variant>"))
    return F.when(keys.isNotNull(), F.array_join(F.array_sort(F.array_distinct(keys)), ","))


def _sql_path(alias: str) -> str:
    return "'" + json_path(alias).replace("\\", "\\\\").replace("'", "\\'") + "'"


def resolve_scalars(
    df: DataFrame, doc: str, spec: Mapping[str, Sequence[str]], keep: Sequence[str]
) -> DataFrame:
    """Resolve every column of ``spec`` to the variant of its first alias holding a non-null scalar.

    Each distinct alias path is looked up once into its own column, checked
    once for being a scalar, and the choice is made in a last projection, so
    the generated code stays small even with dozens of aliases. The
    projections are written as SQL expressions: one call per column keeps
    plan construction cheap. Returns ``keep`` plus one variant column per
    spec entry, named after it.
    """
    paths = sorted({alias for aliases in spec.values() for alias in aliases})
    slot = {alias: f"_alias{i}" for i, alias in enumerate(paths)}
    kept = [f"`{c}`" for c in keep]
    looked_up = df.selectExpr(
        *kept, *[f"try_variant_get(`{doc}`, {_sql_path(a)}, 'variant') AS {slot[a]}" for a in paths]
    )
    scalars = looked_up.selectExpr(
        *kept,
        *[
            f"CASE WHEN NOT schema_of_variant({slot[a]}) RLIKE '^(OBJECT|ARRAY|VOID)' THEN {slot[a]} END AS {slot[a]}"
            for a in paths
        ],
    )
    chosen = []
    for column, aliases in spec.items():
        names = ", ".join(slot[a] for a in aliases)
        chosen.append(f"coalesce({names}) AS `{column}`" if len(aliases) > 1 else f"{names} AS `{column}`")
    return scalars.selectExpr(*kept, *chosen)
