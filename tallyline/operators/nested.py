"""Nested documents: typed fields, arrays opened with positions, loose JSON text."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType


def flat_fields(df: DataFrame, struct: str, fields: Sequence[str] | Mapping[str, str],
                keep: Sequence[str] = ()) -> DataFrame:
    """Select fields of a struct column as top-level columns (a NULL struct gives NULLs).

    ``fields`` is a list of field names or a mapping of output name to a dotted
    path under ``struct``.
    """
    pairs = (fields.items() if isinstance(fields, Mapping) else [(f, f) for f in fields])
    return df.select(*keep, *[F.col(f"{struct}.{path}").alias(name) for name, path in pairs])


def open_array(df: DataFrame, array: str, index_name: str, element_name: str,
               keep: Sequence[str] = ()) -> DataFrame:
    """One row per element with its 0-based position; empty or NULL arrays give no row."""
    return df.select(*keep, F.posexplode(array).alias(index_name, element_name))


def json_elements(text: str | Column, element: StructType | str) -> Column:
    """Elements of JSON text that holds either one object or an array of objects.

    Text that is not valid JSON, or that parses to neither shape, gives NULL,
    so opening the result with ``posexplode`` yields no row for it.
    """
    t = F.col(text) if isinstance(text, str) else text
    schema: DataType = element if isinstance(element, StructType) else StructType.fromDDL(element)
    trimmed = F.trim(t)
    many = F.from_json(trimmed, ArrayType(schema), {"mode": "PERMISSIVE"})
    one = F.from_json(trimmed, schema, {"mode": "PERMISSIVE"})
    return (F.when(trimmed.startswith("["), many)
            .when(trimmed.startswith("{") & one.isNotNull(), F.array(one)))
