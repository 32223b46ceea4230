"""Pack integer records for shuffling, as one packet row per batch and destination.

Some operators shuffle a record for every word in the corpus. As individual rows, these would be
several times larger than the text. Packets use frame-of-reference encoding: each field is stored as
a delta from its minimum in the batch, in as few bytes as possible.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from civicroster.llm.arrays import (
    LOW_BYTE_MASKS,
    to_binary_array,
    sliding_uint64,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    find_runs,
)

PACKET_SCHEMA = (
    "destination long, bases array<long>, widths array<byte>, records binary"
)


def hash_partition(hashes: np.ndarray, num_partitions: int) -> np.ndarray:
    """Distribute 64-bit hashes evenly across partitions using their upper 32 bits."""
    return (
        (hashes >> np.uint64(32)) * np.uint64(num_partitions) >> np.uint64(32)
    ).view(np.int64)


def scatter(destinations: np.ndarray, *fields: np.ndarray) -> pa.Table:
    """Pack records, given as one array per field, into one packet per destination."""
    sort_keys = destinations.astype(np.min_scalar_type(destinations.max(initial=0)))
    order = np.argsort(sort_keys, kind="stable")
    starts, counts = find_runs(sort_keys[order])
    fields = [field.astype(np.int64, copy=False) for field in fields]
    bounds = [(int(f.min()), int(f.max())) if len(f) else (0, 0) for f in fields]
    bases = np.array([low for low, _ in bounds], np.int64)
    widths = np.array(
        [((high - low).bit_length() + 7) // 8 for low, high in bounds], np.int8
    )
    widths[0] = max(widths[0], 1)

    field_offsets = lengths_to_offsets(widths)
    records = np.empty((len(order), field_offsets[-1]), np.uint8)
    for field, base, offset, width in zip(
        fields, bases, field_offsets, widths, strict=False
    ):
        deltas = (field[order] - base).astype("<i8", copy=False)
        records[:, offset : offset + width] = deltas.view(np.uint8).reshape(-1, 8)[
            :, :width
        ]

    field_counts = np.full(len(starts), len(fields))
    return pa.table(
        {
            "destination": destinations[order[starts]],
            "bases": to_list_array(np.tile(bases, len(starts)), field_counts),
            "widths": to_list_array(np.tile(widths, len(starts)), field_counts),
            "records": to_binary_array(
                records.ravel(), lengths_to_offsets(counts) * field_offsets[-1]
            ),
        }
    )


def gather(packets: pa.Table, field_count: int) -> list[np.ndarray]:
    """Unpack all records in the packets into one int64 array per field."""
    bases, widths = (
        pc.list_flatten(packets[name])
        .to_numpy()
        .astype(np.int64)
        .reshape(-1, field_count)
        for name in ("bases", "widths")
    )
    data, packet_offsets = flatten_bytes(packets["records"])
    record_sizes = widths.sum(axis=1)
    counts = np.diff(packet_offsets) // record_sizes
    windows = sliding_uint64(data)
    offsets = lengths_to_offsets(np.repeat(record_sizes, counts))[:-1]
    fields = []
    for base, width in zip(bases.T, widths.T, strict=True):
        deltas = windows[offsets] & np.repeat(LOW_BYTE_MASKS[width], counts)
        fields.append(deltas.view(np.int64) + np.repeat(base, counts))
        offsets += np.repeat(width, counts)
    return fields
