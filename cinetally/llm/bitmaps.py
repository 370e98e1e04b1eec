"""Bitmaps of fixed size that tell most rows apart before a join.

A bitmap can be sent to all tasks however many hashes it was made from. It lets false matches pass, which
the join drops, but never loses one.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITMAP_BITS = 24


def hash_bitmap(rows: DataFrame) -> np.ndarray:
    """A bit for each value that the first bits of ``hash`` take."""
    bit = F.shiftrightunsigned("hash", 64 - BITMAP_BITS) + 1
    parts = (
        rows.groupBy(F.bitmap_bucket_number(bit).alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
        .collect()  # at most 2 ** BITMAP_BITS bits in all
    )
    bitmap = np.zeros(1 << (BITMAP_BITS - 3), np.uint8)
    for row in parts:
        part = np.frombuffer(bytes(row.bits), np.uint8)
        at = (row.bucket - 1) * len(part)
        bitmap[at : at + len(part)] = part
    return bitmap


def in_bitmap(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the bitmap knows each of the unsigned ``hashes``."""
    bits = (hashes >> np.uint64(64 - BITMAP_BITS)).astype(np.int64)
    return (bitmap[bits >> 3] >> (bits & 7).astype(np.uint8) & 1).astype(bool)
