"""Vectorized decoding of protocol buffer messages of the same type into NumPy arrays, one field at a time."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from wayweave.functions.ragged import spans
from wayweave.sources.elements import CorruptFileError

# Protobuf wire types, and the byte widths of the fixed-width types.
_VARINT, _DELIMITED = 0, 2
_FIXED_WIDTHS = {1: 8, 5: 4}
_MAX_VARINT_BYTES = 10
# With fewer messages remaining, NumPy call overhead makes a vectorized step slower than a Python loop.
_MIN_VECTORIZED_MESSAGES = 48


class MessageBatch:
    """A batch of messages given by start and end offsets in ``data``. Fields are returned with their message index."""

    def __init__(self, data: bytes, starts: np.ndarray, ends: np.ndarray):
        self._data = data
        self._bytes = np.frombuffer(data, np.uint8)
        self.starts = starts
        msg_idx = np.flatnonzero(starts < ends)
        fields = []
        offsets = starts[msg_idx]
        while len(msg_idx) > _MIN_VECTORIZED_MESSAGES:
            key, start, offsets = self._next_fields(offsets)
            if (offsets > ends[msg_idx]).any():
                raise CorruptFileError("a field runs past the end of its message")
            fields.append(np.column_stack([msg_idx, key, start, offsets]))
            msg_idx, offsets = (
                msg_idx[offsets < ends[msg_idx]],
                offsets[offsets < ends[msg_idx]],
            )
        remaining_messages = zip(
            msg_idx.tolist(), offsets.tolist(), ends[msg_idx].tolist()
        )
        remaining_fields = [
            value
            for i, *span in remaining_messages
            for field in iter_fields(data, *span)
            for value in (i, *field)
        ]
        fields = np.concatenate(
            [*fields, np.array(remaining_fields, dtype=np.int64).reshape(-1, 4)]
        )
        self._fields = fields[np.argsort(fields[:, 0], kind="stable")].T.copy()

    @classmethod
    def of(cls, messages: Sequence[bytes]) -> MessageBatch:
        offsets = np.cumsum([0, *map(len, messages)])
        # Zero padding terminates any truncated varint in a corrupt final message.
        return cls(b"".join([*messages, bytes(2)]), offsets[:-1], offsets[1:])

    def __len__(self) -> int:
        return len(self.starts)

    def nested(self, field_number: int) -> tuple[MessageBatch, np.ndarray]:
        msg_idx, start, end = self._select(field_number, _DELIMITED)
        return MessageBatch(self._data, start, end), msg_idx

    def texts(self, field_number: int) -> tuple[pa.Array, np.ndarray]:
        msg_idx, start, end = self._select(field_number, _DELIMITED)
        buffers = (
            np.cumsum(np.append(0, end - start), dtype=np.int32),
            self._bytes[spans(start, end - start)[1]],
        )
        strings = pa.StringArray.from_buffers(len(msg_idx), *map(pa.py_buffer, buffers))
        strings.validate(full=True)
        return strings, msg_idx

    def numbers(
        self, field_number: int, may_be_packed: bool = True
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all values of an integer field as signed 64-bit integers, with their message indices."""
        msg_idx, start, end = self._select(
            field_number, _VARINT, _DELIMITED if may_be_packed else _VARINT
        )
        field_idx, byte_offsets = spans(start, end - start)
        varint_bytes = self._bytes[byte_offsets]
        last_byte_idx = np.flatnonzero(varint_bytes < 128)
        widths = np.diff(last_byte_idx, prepend=-1)
        if (self._bytes[end[start < end] - 1] > 127).any() or (
            widths > _MAX_VARINT_BYTES
        ).any():
            raise CorruptFileError("a packed number is incomplete or too long")
        shifted = (varint_bytes & 127).astype(np.int64) << 7 * spans(0, widths)[1]
        return (
            np.add.reduceat(shifted, last_byte_idx - widths + 1),
            msg_idx[field_idx[last_byte_idx]],
        )

    def last(self, field_number: int, default: int | None = None) -> np.ndarray:
        """Return the last value of an integer field in each message. The field is required unless ``default`` is set."""
        values, msg_idx = self.numbers(field_number, may_be_packed=False)
        is_last = np.diff(msg_idx, append=len(self)) > 0
        if default is None and is_last.sum() < len(self):
            raise CorruptFileError(f"field {field_number} is missing")
        result = np.full(len(self), default or 0)
        result[msg_idx[is_last]] = values[is_last]
        return result

    def _select(
        self, field_number: int, *wire_types: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        msg_idx, key, start, end = self._fields[:, self._fields[1] >> 3 == field_number]
        if ((key & 7 != wire_types[0]) & (key & 7 != wire_types[-1])).any():
            raise CorruptFileError(f"field {field_number} has the wrong type")
        return msg_idx, start, end

    def _next_fields(
        self, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Parse the field at each offset, as one vectorized step of :func:`iter_fields`."""
        key, start = self._varints(offsets)
        wire_type, end = key & 7, start.copy()
        for fixed_type, width in _FIXED_WIDTHS.items():
            end[wire_type == fixed_type] += width
        has_varint = (wire_type == _VARINT) | (wire_type == _DELIMITED)
        value, end[has_varint] = self._varints(start[has_varint])
        length = value[wire_type[has_varint] == _DELIMITED]
        if (
            (end == start).any()
            or (key < 8).any()
            or (key >> 32).any()
            or (length >> 32).any()
        ):
            raise CorruptFileError("not a protocol buffer message")
        start = np.where(wire_type == _DELIMITED, end, start)
        end[wire_type == _DELIMITED] += length
        return key, start, end

    def _varints(self, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        values, offsets, active_idx = (
            np.zeros(len(offsets), dtype=np.int64),
            offsets.copy(),
            np.arange(len(offsets)),
        )
        for byte_idx in range(_MAX_VARINT_BYTES):
            current_bytes = self._bytes[offsets[active_idx]].astype(np.int64)
            values[active_idx] |= (current_bytes & 127) << 7 * byte_idx
            offsets[active_idx] += 1
            if not len(active_idx := active_idx[current_bytes > 127]):
                return values, offsets
        raise CorruptFileError("a number is too long")


def iter_fields(data: bytes, offset: int, end: int) -> Iterator[tuple[int, int, int]]:
    """Yield the key (field number and wire type) and the value's start and end offsets for each field of a message."""
    while offset < end:
        key, start = read_varint(data, offset)
        wire_type = key & 7
        if not 8 <= key < 1 << 32 or wire_type not in (
            _VARINT,
            _DELIMITED,
            *_FIXED_WIDTHS,
        ):
            raise CorruptFileError("not a protocol buffer message")
        value, offset = (
            (0, start + _FIXED_WIDTHS[wire_type])
            if wire_type in _FIXED_WIDTHS
            else read_varint(data, start)
        )
        if wire_type == _DELIMITED:
            start, offset = offset, offset + value
        if offset > end:
            raise CorruptFileError("a field runs past the end of its message")
        yield key, start, offset


def parse_message(data: bytes) -> dict[int, int | bytes]:
    """Parse one message into a dict keyed by field number, keeping the last value of each field."""
    fields = iter_fields(data, 0, len(data))
    return {
        key >> 3: data[start:end] if key & 7 else read_varint(data, start)[0]
        for key, start, end in fields
    }


def read_varint(data: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while (byte := data[offset]) > 127:
        value = value | (byte & 127) << shift
        shift = shift + 7
        offset = offset + 1
        if shift == 7 * _MAX_VARINT_BYTES:
            raise CorruptFileError("a number is too long")
    return value | byte << shift, offset + 1
