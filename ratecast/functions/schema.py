"""Schemas from short 'name type, ...' text without a running Spark session."""

from __future__ import annotations

from pyspark.sql import types as T

_SIMPLE = {
    "string": T.StringType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "double": T.DoubleType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "boolean": T.BooleanType(),
}


def _type(text: str) -> T.DataType:
    text = text.strip().lower()
    if text.startswith("array<") and text.endswith(">"):
        return T.ArrayType(_type(text[6:-1]))
    return _SIMPLE[text]


def ddl_schema(text: str) -> T.StructType:
    """``"a string, b array<double>"`` -> StructType (flat columns, simple and array types)."""
    fields = []
    depth, start = 0, 0
    parts = []
    for i, ch in enumerate(text):
        if ch == "<":
            depth += 1
        elif ch == ">":
            depth -= 1
        elif ch == "," and depth == 0:
            parts.append(text[start:i])
            start = i + 1
    parts.append(text[start:])
    for part in parts:
        name, typ = part.strip().split(None, 1)
        fields.append(T.StructField(name, _type(typ), True))
    return T.StructType(fields)
