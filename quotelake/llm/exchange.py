"""Aggregate values by key across shards, shuffling packed arrays instead of individual rows.

Each shard sends its distinct keys once, with partial aggregates, to the buckets that own them. Each bucket merges
the aggregates and responds in request order, so responses can omit the keys. A key costs one entry per shard
regardless of its frequency. No Python code runs per message, so with very many shards and short messages the cost
approaches that of a regular shuffle with one row per key.
"""

import itertools
from collections.abc import Iterator
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from quotelake.llm.arrays import (
    to_binary_array,
    to_list_array,
    flatten_bytes,
    run_start_mask,
)

# A message holds a slice of each array as raw bytes, along with each array's NumPy type code.
MESSAGE_SCHEMA = "recipient int, sender int, types string, arrays array<binary>"
# Signed integers are mostly small counts, so they are encoded as one byte. This byte marks a value stored separately
# at full width.
_ESCAPE = 255


def _encode(array: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
    if array.dtype.kind != "i":
        return [
            to_binary_array(
                np.ascontiguousarray(array).view(np.uint8), offsets * array.itemsize
            )
        ]
    packed = array.astype(np.uint8)
    overflow = np.flatnonzero((array < 0) | (array >= _ESCAPE))
    packed[overflow] = _ESCAPE
    return _encode(packed, offsets) + _encode(
        array[overflow].astype(np.uint64), np.searchsorted(overflow, offsets)
    )


def _decode(
    type_code: str, buffers: Iterator[pa.Array]
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the next array across all messages, returning the concatenated values and per-message lengths."""
    data, offsets = flatten_bytes(next(buffers))
    if np.dtype(type_code).kind != "i":
        return data.view(type_code), np.diff(offsets) // np.dtype(type_code).itemsize
    array = data.astype(np.int64)
    array[data == _ESCAPE] = flatten_bytes(next(buffers))[0].view(np.int64)
    return array, np.diff(offsets)


def build_messages(
    sender: int, recipients: np.ndarray | int, *arrays: np.ndarray
) -> pa.Table:
    """Build one message for each run of consecutive entries with the same recipient."""
    recipients = np.broadcast_to(recipients, len(arrays[0]))
    starts = np.flatnonzero(run_start_mask(recipients))
    offsets = np.append(starts, len(recipients))
    buffers = [buffer for array in arrays for buffer in _encode(array, offsets)]
    message_order = (
        np.arange(len(buffers) * len(starts)).reshape(len(buffers), -1).T.ravel()
    )
    payloads = pa.concat_arrays(buffers).take(message_order).cast(pa.binary())
    return pa.table(
        {
            "recipient": recipients[starts].astype(np.int32),
            "sender": np.full(len(starts), sender, np.int32),
            "types": pa.repeat(
                "".join(array.dtype.char for array in arrays), len(starts)
            ),
            "arrays": to_list_array(payloads, np.full(len(starts), len(buffers))),
        }
    )


def scatter(
    shard: int, num_buckets: int, keys: np.ndarray, *values: np.ndarray
) -> pa.Table:
    """Build messages that range-partition sorted, distinct 64-bit hashes and their values into buckets."""
    return build_messages(
        shard,
        (keys >> np.uint64(32)) * np.uint64(num_buckets) >> np.uint64(32),
        keys,
        *values
    )


class Inbox:
    """The messages for one recipient, with their arrays concatenated in sender order."""

    def __init__(self, table: pa.Table) -> None:
        table = table.sort_by("sender")
        buffers = (
            pc.list_element(table["arrays"], index).combine_chunks()
            for index in itertools.count()
        )
        self.arrays, lengths = zip(
            *(_decode(code, buffers) for code in table["types"][0].as_py()), strict=True
        )
        self.recipient = table["recipient"][0].as_py()
        self._senders = np.repeat(table["sender"].to_numpy(), lengths[0])
        self.keys = self._places = None

    def combine(self, agg_func: np.ufunc) -> Self:
        """Set ``keys`` to the distinct keys received and replace ``arrays`` with per-key aggregates, starting at 0."""
        keys, *values = self.arrays
        self.keys, self._places = np.unique(keys, return_inverse=True)
        self.arrays = [
            np.zeros(len(self.keys), np.result_type(partial, np.int64))
            for partial in values
        ]
        for total, partial in zip(self.arrays, values, strict=True):
            agg_func.at(total, self._places, partial.astype(total.dtype))
        return self

    def answer(self, *values: np.ndarray) -> pa.Table:
        """Build a response to each sender for the keys it sent. Each ``values`` array has an entry per distinct key."""
        return build_messages(
            self.recipient, self._senders, *(array[self._places] for array in values)
        )


def combine_by_key(messages: DataFrame, agg_func: np.ufunc) -> DataFrame:
    """Aggregate scattered messages by key across shards with ``np.add`` or ``np.maximum`` and return the responses."""

    def aggregate_bucket(table: pa.Table) -> pa.Table:
        inbox = Inbox(table).combine(agg_func)
        return inbox.answer(*inbox.arrays)

    return messages.groupBy("recipient").applyInArrow(aggregate_bucket, MESSAGE_SCHEMA)
