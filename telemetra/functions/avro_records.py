"""Binary Avro records of plain fields as struct columns, without the Spark Avro module.

A field is a primitive type or a union of them.  Types become what ``from_avro``
makes of them: a union of one type and null is that type, any other union a struct
with a member per type.
"""

from __future__ import annotations

import json
import struct
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

SPARK_TYPES = {
    "boolean": T.BooleanType(), "int": T.IntegerType(), "long": T.LongType(), "float": T.FloatType(), "double": T.DoubleType(),
    "string": T.StringType(), "bytes": T.BinaryType(),
}


def is_plain(schema: str) -> bool:
    """True for a record whose fields are all primitive types or unions of them."""
    found = json.loads(schema)
    if not isinstance(found, dict) or found.get("type") != "record":
        return False
    return all(is_plain_type(f["type"]) for f in found["fields"])


def is_plain_type(kind: object) -> bool:
    if not isinstance(kind, list):
        return isinstance(kind, str) and kind in (*SPARK_TYPES, "null")
    # Spark widens these two unions to one number.
    return all(isinstance(k, str) and is_plain_type(k) for k in kind) and set(kind) - {"null"} not in (set(), {"int", "long"}, {"float", "double"})


def spark_type(kind: str | list[str]) -> T.DataType:
    if isinstance(kind, str):
        return SPARK_TYPES.get(kind, T.NullType())
    members = [k for k in kind if k != "null"]
    if len(members) == 1:
        return SPARK_TYPES[members[0]]
    return T.StructType([T.StructField(f"member{i}", SPARK_TYPES[k]) for i, k in enumerate(members)])


def read_whole(data: bytes, at: int, bits: int) -> tuple[int, int]:
    """A zigzag number and the position after it."""
    number = shift = 0
    while True:
        byte = data[at]
        at += 1
        number |= (byte & 127) << shift
        shift += 7
        if byte < 128:
            break
    if number >> bits:
        raise ValueError("number out of range")
    return (number >> 1) ^ -(number & 1), at


def read_value(data: bytes, at: int, kind: str | list[str]) -> tuple[object, int]:
    """A value of type ``kind`` and the position after it; raises an error where the data end early or don't fit."""
    if isinstance(kind, list):
        branch, at = read_whole(data, at, 64)
        if not 0 <= branch < len(kind):
            raise ValueError("no such branch")
        value, at = read_value(data, at, kind[branch])
        members = [k for k in kind if k != "null"]
        if len(members) > 1 and kind[branch] != "null":
            value = {f"member{members.index(kind[branch])}": value}
        return value, at
    if kind == "null":
        return None, at
    if kind in ("int", "long"):
        return read_whole(data, at, 32 if kind == "int" else 64)
    if kind == "boolean":
        return data[at] != 0, at + 1
    if kind in ("float", "double"):
        code, size = ("<f", 4) if kind == "float" else ("<d", 8)
        return struct.unpack_from(code, data, at)[0], at + size
    size, at = read_whole(data, at, 64)
    if not 0 <= size <= len(data) - at:
        raise ValueError("text ends early")
    value = data[at : at + size]
    return value.decode() if kind == "string" else value, at + size


def record_reader(schema: str) -> Callable[[Column], Column]:
    """A function from a binary column to the structs it holds; null where a record ends early or can't be read."""
    fields = [(f["name"], f["type"]) for f in json.loads(schema)["fields"]]
    kind = T.StructType([T.StructField(name, spark_type(k)) for name, k in fields])
    arrow = to_arrow_type(kind)

    def record(data: bytes | None) -> dict | None:
        found, at = {}, 0
        try:
            for name, k in fields:
                found[name], at = read_value(data or b"", at, k)
        except (IndexError, ValueError, struct.error):
            return None
        return found

    @F.arrow_udf(kind)
    def read(bodies: pa.Array) -> pa.Array:
        return pa.array([record(body.as_py()) for body in bodies], arrow)

    return read.asNondeterministic()  # else the planner runs it again for each filter
