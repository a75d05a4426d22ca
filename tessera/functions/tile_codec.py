"""Protocol-buffer decoding of tile payloads inside Python workers.

Spark has no built-in protobuf reader without an extra jar, so payloads are
decoded in Arrow batches by the ``protobuf`` package (its C ``upb`` parser),
with message classes built at runtime from a descriptor. Nothing here touches
Spark: :mod:`tessera.operators.payloads` wires these helpers into
``mapInArrow`` so that Spark partitions, shuffles and aggregates the work.

Road tiles use this proto3 schema (``road_tile.v2``)::

    message Segment { int64 segment_id = 1; double length = 2;
                      int32 road_class = 3; int32 speed_category = 5; }
    message Tile    { repeated Segment segment = 1; }
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa

ROAD_TILE_MESSAGE = "tessera.roadtile.v2.Tile"

# Fields of a decoded road segment, with their Arrow types, in output order.
SEGMENT_FIELDS = {
    "segment_id": pa.int64(),
    "length": pa.float64(),
    "road_class": pa.int32(),
    "speed_category": pa.int32(),
}


def road_tile_descriptor_set() -> bytes:
    """Serialized ``FileDescriptorSet`` of the road tile schema."""
    from google.protobuf import descriptor_pb2

    fdp = descriptor_pb2.FileDescriptorProto(
        name="tessera/road_tile_v2.proto", package="tessera.roadtile.v2", syntax="proto3")
    field = descriptor_pb2.FieldDescriptorProto
    segment = fdp.message_type.add(name="Segment")
    for name, number, ftype in (("segment_id", 1, field.TYPE_INT64),
                                ("length", 2, field.TYPE_DOUBLE),
                                ("road_class", 3, field.TYPE_INT32),
                                ("speed_category", 5, field.TYPE_INT32)):
        segment.field.add(name=name, number=number, type=ftype, label=field.LABEL_OPTIONAL)
    tile = fdp.message_type.add(name="Tile")
    tile.field.add(name="segment", number=1, type=field.TYPE_MESSAGE,
                   type_name=".tessera.roadtile.v2.Segment", label=field.LABEL_REPEATED)
    return descriptor_pb2.FileDescriptorSet(file=[fdp]).SerializeToString()


class _ClassCache(dict):
    """Generated message classes by (descriptor set, message name), per process.

    It pickles as an empty cache, so shipping this module's functions to
    Python workers never tries to serialize a generated class.
    """

    def __reduce__(self):
        return (_ClassCache, ())


_CLASSES = _ClassCache()


def message_class(descriptor_set: bytes, message: str):
    """The generated class of ``message``, built once per worker process."""
    key = (descriptor_set, message)
    if key not in _CLASSES:
        from google.protobuf import descriptor_pb2, descriptor_pool, message_factory

        pool = descriptor_pool.DescriptorPool()
        for fdp in descriptor_pb2.FileDescriptorSet.FromString(descriptor_set).file:
            pool.Add(fdp)
        _CLASSES[key] = message_factory.GetMessageClass(pool.FindMessageTypeByName(message))
    return _CLASSES[key]


def road_tile_class():
    return message_class(road_tile_descriptor_set(), ROAD_TILE_MESSAGE)


class TileDecodeError(ValueError):
    """A payload is missing or is not a valid encoding of the message."""


def parse(cls, payload: bytes | None, handle: str | None):
    """Parse one payload; raise :class:`TileDecodeError` with the handle on failure."""
    if payload is None:
        raise TileDecodeError(f"missing blob for data_handle {handle!r}")
    try:
        return cls.FromString(payload)
    except Exception as exc:  # the parser raises DecodeError or RuntimeWarning
        raise TileDecodeError(f"undecodable payload for data_handle {handle!r}: {exc}") from None


def summarize_payloads(payloads: Sequence[bytes | None], handles: Sequence[str | None],
                       fail: bool) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Per payload: segment count, sum of lengths and an error text.

    Absent lengths read as 0.0 (proto3 default). With ``fail`` the first bad
    payload raises; otherwise its counts are null and the error says why.
    """
    cls = road_tile_class()
    counts, totals, errors = [], [], []
    for payload, handle in zip(payloads, handles):
        try:
            segments = parse(cls, payload, handle).segment
        except TileDecodeError as exc:
            if fail:
                raise
            counts.append(None)
            totals.append(None)
            errors.append("missing" if payload is None else "undecodable")
            continue
        counts.append(len(segments))
        totals.append(float(sum(s.length for s in segments)))
        errors.append(None)
    return (pa.array(counts, pa.int32()), pa.array(totals, pa.float64()),
            pa.array(errors, pa.string()))


def sum_by_class(payloads: Sequence[bytes | None], handles: Sequence[str | None],
                 fail: bool) -> tuple[pa.Array, pa.Array]:
    """Per payload: segment count and sum of lengths of each road class in it, and an error text.

    An empty payload gives an empty list; bad ones are treated as in :func:`summarize_payloads`.
    """
    cls = road_tile_class()
    sums, errors = [], []
    for payload, handle in zip(payloads, handles):
        try:
            segments = parse(cls, payload, handle).segment
        except TileDecodeError:
            if fail:
                raise
            sums.append(None)
            errors.append("missing" if payload is None else "undecodable")
            continue
        lengths: dict[int, list[float]] = {}
        for s in segments:
            lengths.setdefault(s.road_class, []).append(s.length)
        sums.append([(c, len(own), float(sum(own))) for c, own in lengths.items()])
        errors.append(None)
    kind = pa.struct([("road_class", pa.int32()), ("n_segments", pa.int64()), ("total_length", pa.float64())])
    return pa.array(sums, pa.list_(kind)), pa.array(errors, pa.string())


def segment_struct_type(fields: Iterable[str]) -> pa.StructType:
    return pa.struct([pa.field(f, SEGMENT_FIELDS[f], nullable=False) for f in fields])


def decode_segment_lists(payloads: Sequence[bytes | None], handles: Sequence[str | None],
                         fields: Sequence[str], fail: bool) -> tuple[pa.Array, pa.Array]:
    """Per payload: the list of segments (only ``fields``) and an error text.

    Entries stay in payload order, repeats included; an empty payload gives an
    empty list and a bad one a null list (or an exception with ``fail``).
    """
    cls = road_tile_class()
    columns: dict[str, list] = {f: [] for f in fields}
    offsets = [0]
    valid, errors = [], []
    for payload, handle in zip(payloads, handles):
        try:
            segments = parse(cls, payload, handle).segment
        except TileDecodeError:
            if fail:
                raise
            offsets.append(offsets[-1])
            valid.append(False)
            errors.append("missing" if payload is None else "undecodable")
            continue
        for f in fields:
            columns[f].extend([getattr(s, f) for s in segments])
        offsets.append(offsets[-1] + len(segments))
        valid.append(True)
        errors.append(None)
    struct_type = segment_struct_type(fields)
    values = pa.StructArray.from_arrays(
        [pa.array(columns[f], SEGMENT_FIELDS[f]) for f in fields], fields=list(struct_type))
    mask = None if all(valid) else pa.array([not v for v in valid])
    lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values, mask=mask)
    return lists, pa.array(errors, pa.string())


# ---------------------------------------------------------------------------
# Generic decoding by descriptor, for layers with other protobuf schemas.


def _field_tree(paths: Iterable[str]) -> dict:
    tree: dict = {}
    for path in paths:
        node = tree
        for part in path.split("."):
            node = node.setdefault(part, {})
    return tree


def spark_type_of(descriptor, keep: dict | None = None, depth: int = 0):
    """Spark type of a message descriptor, keeping only the fields in ``keep``."""
    from google.protobuf.descriptor import FieldDescriptor as FD
    from pyspark.sql import types as T

    if depth > 16:
        raise ValueError(f"message {descriptor.full_name} nests too deeply")
    scalar = {
        FD.TYPE_DOUBLE: T.DoubleType(), FD.TYPE_FLOAT: T.FloatType(),
        FD.TYPE_INT64: T.LongType(), FD.TYPE_SINT64: T.LongType(), FD.TYPE_SFIXED64: T.LongType(),
        FD.TYPE_UINT64: T.DecimalType(20, 0), FD.TYPE_FIXED64: T.DecimalType(20, 0),
        FD.TYPE_INT32: T.IntegerType(), FD.TYPE_SINT32: T.IntegerType(),
        FD.TYPE_SFIXED32: T.IntegerType(), FD.TYPE_UINT32: T.LongType(),
        FD.TYPE_FIXED32: T.LongType(), FD.TYPE_BOOL: T.BooleanType(),
        FD.TYPE_STRING: T.StringType(), FD.TYPE_BYTES: T.BinaryType(), FD.TYPE_ENUM: T.StringType(),
    }
    out = []
    for field in descriptor.fields:
        if keep and field.name not in keep:
            continue
        sub = (keep or {}).get(field.name) or None
        if field.type == FD.TYPE_MESSAGE:
            if field.message_type.GetOptions().map_entry:
                k_t = spark_type_of(field.message_type, {"key": {}}, depth + 1)["key"].dataType
                v_t = spark_type_of(field.message_type, {"value": sub or {}}, depth + 1)["value"].dataType
                out.append(T.StructField(field.name, T.MapType(k_t, v_t), True))
                continue
            element = spark_type_of(field.message_type, sub, depth + 1)
        else:
            element = scalar[field.type]
        is_repeated = field.is_repeated
        out.append(T.StructField(field.name, T.ArrayType(element, False) if is_repeated else element, True))
    missing = set(keep or {}) - {f.name for f in descriptor.fields}
    if missing:
        raise ValueError(f"message {descriptor.full_name} has no field {sorted(missing)}")
    return T.StructType(out)


def message_to_python(message, keep: dict | None = None) -> dict:
    """Convert a parsed message to plain Python values matching :func:`spark_type_of`."""
    from decimal import Decimal

    from google.protobuf.descriptor import FieldDescriptor as FD

    def convert(field, value, sub):
        if field.type == FD.TYPE_MESSAGE:
            return message_to_python(value, sub)
        if field.type == FD.TYPE_ENUM:
            enum_value = field.enum_type.values_by_number.get(value)
            return enum_value.name if enum_value is not None else str(value)
        if field.type in (FD.TYPE_UINT64, FD.TYPE_FIXED64):
            return Decimal(value)
        return value

    result = {}
    for field in message.DESCRIPTOR.fields:
        if keep and field.name not in keep:
            continue
        sub = (keep or {}).get(field.name) or None
        value = getattr(message, field.name)
        if field.type == FD.TYPE_MESSAGE and field.message_type.GetOptions().map_entry:
            value_field = field.message_type.fields_by_name["value"]
            result[field.name] = {k: convert(value_field, v, sub) for k, v in value.items()}
        elif field.is_repeated:
            result[field.name] = [convert(field, v, sub) for v in value]
        elif field.type == FD.TYPE_MESSAGE and not message.HasField(field.name):
            result[field.name] = None
        else:
            result[field.name] = convert(field, value, sub)
    return result


def field_tree(fields: Iterable[str] | None) -> dict | None:
    """Dotted field paths (``segment.length``) as a nested selection tree."""
    return _field_tree(fields) if fields else None


def encoded_fields(payload: bytes) -> Counter:
    """How often each (message, field number, wire type) occurs in a road tile, whether the schema knows it or not.

    A message class without fields keeps all that it reads as unknown fields.
    """
    from google.protobuf import empty_pb2, unknown_fields

    def fields(data: bytes):
        return unknown_fields.UnknownFieldSet(empty_pb2.Empty.FromString(data))

    found = Counter()
    for top in fields(payload):
        found["Tile", top.field_number, top.wire_type] += 1
        if (top.field_number, top.wire_type) == (1, 2):
            found.update(("Segment", field.field_number, field.wire_type) for field in fields(top.data))
    return found
