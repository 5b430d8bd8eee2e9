"""Canonical JSON text of a record, for content-derived event ids.

The canonical form sorts keys at every depth, separates items with ``", "`` and
keys from values with ``": "``, escapes non-ASCII characters as ``\\uXXXX`` and
keeps numbers exactly as written. Spark's own JSON writer renormalises numbers
(``5000.0`` becomes ``5000``) and has no such separators, so this one step runs
as an Arrow-batched pandas UDF; the SHA-256 over its output runs in the JVM.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


class _Literal(str):
    """A JSON number or constant kept as the text it was written with."""


def canonical_json(text: str | None) -> str | None:
    """Canonical text of one JSON document; None when ``text`` is not valid JSON."""
    if text is None:
        return None
    try:
        value = json.loads(text, parse_int=_Literal, parse_float=_Literal, parse_constant=_Literal)
    except ValueError:
        return None
    return _render(value)


def _render(value) -> str:
    if isinstance(value, dict):
        return "{" + ", ".join(json.dumps(k) + ": " + _render(value[k]) for k in sorted(value)) + "}"
    if isinstance(value, list):
        return "[" + ", ".join(_render(v) for v in value) + "]"
    if isinstance(value, _Literal):
        return str(value)
    return json.dumps(value)


@pandas_udf(StringType())
def _canonical_json_udf(texts: pd.Series) -> pd.Series:
    return texts.map(canonical_json)


def canonical(text: Column) -> Column:
    """Column of canonical JSON text (see module docstring)."""
    return _canonical_json_udf(text)


def content_event_id(file_name: Column, record: Column) -> Column:
    """Lowercase hex SHA-256 of ``'<file name>:<canonical record>'``."""
    return F.sha2(F.concat(file_name, F.lit(":"), canonical(record)), 256)
