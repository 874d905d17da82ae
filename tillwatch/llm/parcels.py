"""Integer arrays packed into rows, for shuffles that would be too large with a row per token.

A message is a row with a ``sender``, a ``receiver`` and compressed ``data``. Grouping messages by
receiver is an ordinary Spark shuffle. Replies preserve the order of the request, so they need no
join keys.
"""

import itertools
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import zstandard

from tillwatch.llm.arrays import lengths_to_offsets, find_run_offsets

MESSAGE_SCHEMA = "sender long, receiver long, data binary"
_MESSAGE_ARROW_SCHEMA = pa.schema(
    {"sender": pa.int64(), "receiver": pa.int64(), "data": pa.binary()}
)


def pack_arrays(*arrays: np.ndarray) -> bytes:
    """Split integer arrays into byte planes (bytes of equal significance) and compress them."""
    header, planes = [len(arrays)], []
    for array in arrays:
        values = np.asarray(array).astype("<u8")
        width = (int(values.max(initial=0)).bit_length() + 7) // 8
        header += [len(values), width]
        planes.append(values.view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes())
    return zstandard.compress(
        b"".join([np.array(header, "<u4").tobytes(), *planes]), level=1
    )


def unpack_arrays(payload: pa.Scalar) -> list[np.ndarray]:
    """Decode a payload written by :func:`pack_arrays` into arrays of 64-bit integers."""
    raw = zstandard.decompress(payload.as_py())
    header = np.frombuffer(raw, "<u4", 1 + 2 * int.from_bytes(raw[:4], "little"))
    arrays, offset = [], header.nbytes
    for length, width in header[1:].reshape(-1, 2).tolist():
        values = np.zeros((length, 8), np.uint8)
        for plane in range(width):
            values[:, plane] = np.frombuffer(raw, np.uint8, length, offset)
            offset += length
        arrays.append(values.view("<i8").ravel())
    return arrays


def scatter_messages(
    sender: int, receivers: np.ndarray, *columns: np.ndarray
) -> pa.Table:
    """Build one message per receiver, containing the entries of ``columns`` addressed to it."""
    order = _argsort_by_receiver(receivers)
    offsets = find_run_offsets(receivers[order])
    sorted_columns = [column[order] for column in columns]
    return _build_message_table(
        sender, receivers[order[offsets[:-1]]], offsets, sorted_columns
    )


class ReceivedMessages:
    """One receiver's messages, unpacked and concatenated into ``columns`` in sender order."""

    def __init__(self, messages: pa.Table, width: int):
        messages = messages.sort_by("sender")
        unpacked = [unpack_arrays(payload) for payload in messages["data"]]
        self._senders = messages["sender"].to_numpy()
        self._bounds = lengths_to_offsets([len(arrays[0]) for arrays in unpacked])
        empty_columns = [np.empty(0, np.int64)] * width
        self.columns = [
            np.concatenate(parts) for parts in zip(empty_columns, *unpacked)
        ]

    def layout(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the senders and the number of entries from each."""
        return self._senders, np.diff(self._bounds)

    def reply(self, sender: int, *columns: np.ndarray) -> pa.Table:
        """Build reply messages with one entry of ``columns`` for every entry received."""
        return _build_message_table(sender, self._senders, self._bounds, columns)


def gather_replies(messages: pa.Table, receivers: np.ndarray, width: int) -> np.ndarray:
    """Return the ``width`` reply columns for a :func:`scatter_messages` call, in request order."""
    columns = np.empty((width, len(receivers)), np.int64)
    columns[:, _argsort_by_receiver(receivers)] = ReceivedMessages(
        messages, width
    ).columns
    return columns


def _argsort_by_receiver(receivers: np.ndarray) -> np.ndarray:
    # Downcast because NumPy uses radix sort for narrow integer types.
    min_dtype = np.min_scalar_type(-1 - receivers.max(initial=0))
    return np.argsort(receivers.astype(min_dtype), kind="stable")


def _build_message_table(
    sender: int,
    receivers: np.ndarray,
    offsets: np.ndarray,
    columns: Sequence[np.ndarray],
) -> pa.Table:
    spans = itertools.pairwise(offsets)
    data = [
        pack_arrays(*[column[start:end] for column in columns]) for start, end in spans
    ]
    return pa.table(
        [[sender] * len(data), receivers, data], schema=_MESSAGE_ARROW_SCHEMA
    )
