"""Compute corpus-wide shingle frequencies for each block of texts, without shuffling one row per shingle.

Each shingle's counts are summed in its hash bucket, and there are as many buckets as blocks. An all-to-all exchange
would make the number of packets quadratic in the corpus size, so packets are routed through a butterfly network. Each
hop resolves one digit of the bucket ID and partially aggregates the counts of equal shingles. A node exchanges packets
with at most ``MAX_FANOUT`` others and holds about one block's worth of counts. Responses follow the reverse path.
"""

from collections.abc import Callable, Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

# At this fanout, a 3 MB block puts about a thousand shingles in each packet, and three hops cover 400 TB.
MAX_FANOUT = 512

# A shingle's route is the part of its bucket ID not yet resolved by earlier hops. Its key is 32 more bits of its hash.
_PACKET_SCHEMA = pa.schema(
    {
        "sender": pa.int64(),
        "receiver": pa.int64(),
        "routes": pa.binary(),
        "keys": pa.binary(),
        "counts": pa.binary(),
    }
)
_RESPONSE_SCHEMA = pa.schema(
    {"asker": pa.int64(), "answerer": pa.int64(), "classes": pa.binary()}
)


class Butterfly(NamedTuple):
    """A butterfly network whose node IDs have ``hops`` digits in base ``fanout``."""

    fanout: int
    hops: int

    @classmethod
    def for_blocks(cls, n_blocks: int) -> "Butterfly":
        """Return a network with a node for each block, minimizing first the hop count and then the fanout."""
        hops = next(hops for hops in count(1) if MAX_FANOUT**hops >= n_blocks)
        return cls(
            next(fanout for fanout in count(1) if fanout**hops >= n_blocks), hops
        )

    @property
    def n_nodes(self) -> int:
        return self.fanout**self.hops


def _pack_values(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the values into an Arrow binary array, with one element per pair of consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _unpack_values(column: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def _build_packets(
    sender: int,
    routes: np.ndarray,
    keys: np.ndarray,
    counts: np.ndarray,
    span: int,
    fanout: int,
) -> pa.RecordBatch:
    """Partition a node's shingles, sorted by route, into one packet per receiver, each covering ``span`` routes."""
    digits, starts = np.unique(routes // span, return_index=True)
    receivers = sender + (digits.astype(np.int64) - sender // span % fanout) * span
    remaining_routes = (routes % span).astype(np.min_scalar_type(span))
    payload = (
        remaining_routes,
        keys.astype(np.uint32),
        counts.clip(max=2**32 - 1).astype(np.uint32),
    )
    packed = (_pack_values(values, np.append(starts, len(keys))) for values in payload)
    return pa.record_batch(
        [np.full(len(digits), sender), receivers, *packed], schema=_PACKET_SCHEMA
    )


def _aggregate_counts(
    packets: pa.Table, span: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct shingles a node received, sorted by route and key, their totals, and the inverse indices."""
    routes = _unpack_values(packets["routes"], np.min_scalar_type(span)).astype(
        np.uint64
    )
    shingles, inverse = np.unique(
        routes << 32 | _unpack_values(packets["keys"], np.uint32), return_inverse=True
    )
    return (
        shingles,
        np.bincount(inverse, _unpack_values(packets["counts"], np.uint32)),
        inverse,
    )


def _build_responses(packets: pa.Table, classes: np.ndarray) -> pa.Table:
    offsets = np.append(0, np.cumsum(pc.binary_length(packets["keys"]).to_numpy() // 4))
    return pa.table(
        [packets["sender"], packets["receiver"], _pack_values(classes, offsets)],
        schema=_RESPONSE_SCHEMA,
    )


def _resolve_packets(packets: DataFrame, span: int, fanout: int) -> DataFrame:
    """Return one ``_RESPONSE_SCHEMA`` row per packet. Receivers covering multiple buckets query the next hop first."""

    def classify_shingles(received: pa.Table) -> pa.Table:
        _, totals, inverse = _aggregate_counts(received, span)
        return _build_responses(
            received, np.frexp(totals - 1)[1].astype(np.uint8)[inverse]
        )

    def forward_packets(received: pa.Table) -> pa.Table:
        shingles, totals, _ = _aggregate_counts(received, span)
        node = received["receiver"][0].as_py()
        return pa.table(
            _build_packets(
                node, shingles >> 32, shingles, totals, span // fanout, fanout
            )
        )

    def relay_responses(received: pa.Table, responses: pa.Table) -> pa.Table:
        _, _, inverse = _aggregate_counts(received, span)
        return _build_responses(
            received,
            _unpack_values(responses.sort_by("answerer")["classes"], np.uint8)[inverse],
        )

    nodes = packets.groupBy("receiver")
    if span == 1:
        return nodes.applyInArrow(
            classify_shingles, from_arrow_schema(_RESPONSE_SCHEMA)
        )
    next_hop_responses = _resolve_packets(
        nodes.applyInArrow(forward_packets, from_arrow_schema(_PACKET_SCHEMA)),
        span // fanout,
        fanout,
    )
    return nodes.cogroup(next_hop_responses.groupBy("asker")).applyInArrow(
        relay_responses, from_arrow_schema(_RESPONSE_SCHEMA)
    )


def compute_rarity_classes(
    blocks: DataFrame,
    butterfly: Butterfly,
    count_block: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
) -> DataFrame:
    """Return ``(block, classes)`` for each ``(block, texts)`` row, where each block is a node in the butterfly network.

    ``count_block`` returns the sorted distinct 64-bit shingles of a block's texts and their counts. Once concatenated,
    ``classes`` has one byte per shingle: 0 for a total count of one, plus one for each doubling. Shingles that collide
    on both bucket and key have their frequency overestimated, consistently across blocks. A block without shingles
    produces no row.
    """
    span = butterfly.n_nodes // butterfly.fanout

    def emit_packets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, texts in zip(batch["block"].to_pylist(), batch["texts"]):
                shingles, counts = count_block(texts.values)
                buckets = (shingles >> 32) * butterfly.n_nodes >> 32
                yield _build_packets(
                    block, buckets, shingles, counts, span, butterfly.fanout
                )

    return (
        _resolve_packets(
            blocks.mapInArrow(emit_packets, from_arrow_schema(_PACKET_SCHEMA)),
            span,
            butterfly.fanout,
        )
        .groupBy(F.col("asker").alias("block"))
        .agg(
            F.sort_array(F.collect_list(F.struct("answerer", "classes")))[
                "classes"
            ].alias("classes")
        )
    )
