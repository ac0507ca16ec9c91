"""JSON message payloads: permissive, strictly typed decoding and encoding.

Decoding parses each payload once into a VARIANT and reads every field with an
explicit JSON-type check, all inside the JVM:

* ids and integer columns must be JSON integers (a quoted number is NULL) and
  must fit the column type;
* money is a JSON number or numeric string, rounded half up to 2 decimals, NULL
  beyond ``decimal(19,2)``;
* timestamps are strings ``yyyy-MM-dd HH:mm:ss`` or ISO-8601 (``T``, optional
  ``Z`` or offset), read as UTC;
* strings must be JSON strings and are kept exactly;
* anything missing, null or of another JSON type is NULL.

A NULL, empty or non-JSON payload decodes to all-NULL columns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.schemas import TableSpec

#: JSON integer kinds as reported by ``schema_of_variant``.
INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")
#: Start of a date-time text: a date, ``T`` or a space, then hours and minutes.
TIMESTAMP_SHAPE = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}"
#: Text of a JSON object: optional white space, then an opening brace.
OBJECT_SHAPE = r"^\s*\{"

JSON_WRITE_OPTIONS = {"timestampFormat": "yyyy-MM-dd HH:mm:ss", "ignoreNullFields": "false"}


def payload_text(value: Column | str) -> Column:
    """Message bytes as UTF-8 text; invalid byte sequences become U+FFFD."""
    col = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(col.cast("string"))


def parse(text: Column) -> Column:
    """Parse JSON text into a VARIANT; NULL when it is not valid JSON."""
    return F.try_parse_json(text)


def is_object_text(text: Column) -> Column:
    """True when ``text`` is the text of a JSON object (checked together with ``parse``)."""
    return F.coalesce(text.rlike(OBJECT_SHAPE), F.lit(False))


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def _field(obj: Column, name: str) -> Column:
    return F.variant_get(obj, f"$.{name}", "variant")


def typed_field(obj: Column, name: str, dtype: T.DataType) -> Column:
    """Read one field of a parsed object with the module's typing rules."""
    sub = _field(obj, name)
    kind = _kind(sub)
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType)):
        return F.when(kind.isin(*INTEGER_KINDS), F.try_variant_get(sub, "$", dtype.simpleString()))
    if isinstance(dtype, T.StringType):
        return F.when(kind == "STRING", F.variant_get(sub, "$", "string"))
    if isinstance(dtype, T.DecimalType):
        numeric = kind.isin(*INTEGER_KINDS, "DOUBLE", "FLOAT", "STRING") | kind.startswith("DECIMAL")
        return F.when(numeric, F.try_variant_get(sub, "$", dtype.simpleString()))
    if isinstance(dtype, T.TimestampType):
        text = F.variant_get(sub, "$", "string")
        return F.when((kind == "STRING") & text.rlike(TIMESTAMP_SHAPE), text.try_cast("timestamp"))
    if isinstance(dtype, T.BooleanType):
        return F.when(kind == "BOOLEAN", F.variant_get(sub, "$", "boolean"))
    raise TypeError(f"unsupported column type {dtype}")


def decode_columns(obj: Column, spec: TableSpec) -> list[Column]:
    """All columns of ``spec`` read from the parsed object ``obj``."""
    return [typed_field(obj, c.name, c.dtype).cast(c.dtype).alias(c.name) for c in spec.columns]


def array_field(obj: Column, name: str) -> Column:
    """A field that must be a JSON array, as ``array<variant>``; NULL otherwise."""
    return F.try_variant_get(obj, f"$.{name}", "array<variant>")


def element_object(elem: Column) -> Column:
    """An array element as an object: objects as they are, JSON strings holding
    an object parsed once more, anything else NULL."""
    kind = _kind(elem)
    inner = F.try_parse_json(F.variant_get(elem, "$", "string"))
    return (F.when(kind.startswith("OBJECT"), elem)
             .when((kind == "STRING") & _kind(inner).startswith("OBJECT"), inner))


def encode(*cols: Column | str) -> Column:
    """Serialize columns as one JSON object: whole-second UTC timestamps, money as
    numbers, and NULL written as an explicit ``null``."""
    return F.to_json(F.struct(*cols), JSON_WRITE_OPTIONS)
