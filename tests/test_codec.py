"""Decoding of road tile payloads, on hand-written wire bytes."""

import pytest

from tessera.functions import tile_codec

# Two segments: (id 1, length 1.5) and (id 2, length 2.25).
TWO_SEGMENTS = bytes.fromhex("0a0b080111000000000000f83f0a0b0802110000000000000240")


def decode(payload):
    lists, errors = tile_codec.decode_segment_lists([payload], ["h"], ("segment_id", "length", "road_class"),
                                                    fail=False)
    return lists.to_pylist()[0], errors.to_pylist()[0]


def test_two_segments():
    segments, error = decode(TWO_SEGMENTS)
    assert error is None
    assert segments == [{"segment_id": 1, "length": 1.5, "road_class": 0},
                        {"segment_id": 2, "length": 2.25, "road_class": 0}]


def test_unknown_field_is_ignored():
    segments, error = decode(TWO_SEGMENTS + bytes.fromhex("7801"))
    assert error is None and [s["length"] for s in segments] == [1.5, 2.25]


def test_truncated_payload_is_an_error():
    assert decode(TWO_SEGMENTS[:-3]) == (None, "undecodable")
    with pytest.raises(tile_codec.TileDecodeError):
        tile_codec.summarize_payloads([TWO_SEGMENTS[:-3]], ["h"], fail=True)


def test_empty_payload_is_an_empty_tile():
    assert decode(b"") == ([], None)
    counts, totals, errors = tile_codec.summarize_payloads([b""], ["h"], fail=True)
    assert counts.to_pylist() == [0] and totals.to_pylist() == [0.0]


def test_absent_length_reads_as_zero():
    segments, _ = decode(bytes.fromhex("0a020801"))
    assert segments == [{"segment_id": 1, "length": 0.0, "road_class": 0}]


def test_missing_payload():
    assert decode(None) == (None, "missing")


def test_round_trip_through_the_message_class():
    cls = tile_codec.road_tile_class()
    tile = cls()
    for i, (length, road_class) in enumerate([(12.5, 1), (0.25, 5), (7.0, 0)]):
        seg = tile.segment.add()
        seg.segment_id, seg.length, seg.road_class = i + 10, length, road_class
    segments, error = decode(tile.SerializeToString())
    assert error is None
    assert [(s["segment_id"], s["length"], s["road_class"]) for s in segments] == \
        [(10, 12.5, 1), (11, 0.25, 5), (12, 7.0, 0)]


def test_descriptor_types():
    from pyspark.sql import types as T

    descriptor = tile_codec.road_tile_class().DESCRIPTOR
    struct = tile_codec.spark_type_of(descriptor, tile_codec.field_tree(["segment.length"]))
    assert struct == T.StructType([T.StructField(
        "segment", T.ArrayType(T.StructType([T.StructField("length", T.DoubleType())]), False))])
