"""A minimal ONNX text classifier for tests, with outputs that can be computed by hand."""

import numpy as np

_FLOAT = 1
_INT64 = 7
_INT_ATTRIBUTE = 2
_INTS_ATTRIBUTE = 7


def build_word_sum_model(logits_per_token: list[list[float]]) -> bytes:
    """Build a serialized ONNX model that sums the per-token logits of its ``input_ids``."""
    table = np.array(logits_per_token, "<f4")
    weights = _encode_message(
        *((1, size) for size in table.shape),
        (2, _FLOAT),
        (8, "table"),
        (9, table.tobytes())
    )
    gather_node = _encode_message(
        (1, "table"), (1, "input_ids"), (2, "per_token"), (4, "Gather")
    )
    reduce_sum_node = _encode_message(
        (1, "per_token"),
        (2, "logits"),
        (4, "ReduceSum"),
        (5, _encode_message((1, "axes"), (8, 1), (20, _INTS_ATTRIBUTE))),
        (5, _encode_message((1, "keepdims"), (3, 0), (20, _INT_ATTRIBUTE))),
    )
    graph = _encode_message(
        (1, gather_node),
        (1, reduce_sum_node),
        (2, "word_sum"),
        (5, weights),
        (11, _encode_tensor_info("input_ids", _INT64)),
        (12, _encode_tensor_info("logits", _FLOAT)),
    )
    return _encode_message((1, 7), (7, graph), (8, _encode_message((2, 11))))


def _encode_tensor_info(name: str, element_type: int) -> bytes:
    return _encode_message(
        (1, name), (2, _encode_message((1, _encode_message((1, element_type)))))
    )


def _encode_message(*fields: tuple[int, int | str | bytes]) -> bytes:
    """Encode (field number, value) pairs as a protobuf message."""
    encoded = b""
    for field_num, value in fields:
        if isinstance(value, int):
            encoded += _encode_varint(field_num << 3) + _encode_varint(value)
        else:
            payload = value.encode() if isinstance(value, str) else value
            encoded += (
                _encode_varint(field_num << 3 | 2)
                + _encode_varint(len(payload))
                + payload
            )
    return encoded


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
