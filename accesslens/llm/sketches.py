"""Bit maps of hashed keys: small enough for every task, and never missing a key."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accesslens.llm.words import mix

#: Bits per map (8 MB). More keys than that make a map less selective, not wrong.
WIDTH_BITS = 26


def cells(keys: np.ndarray, row: int = 0, width_bits: int = WIDTH_BITS) -> np.ndarray:
    """The cell of each 64-bit key in a ``row`` of the sketch."""
    return (mix(keys.view(np.uint64) ^ np.uint64(row * 0x5851F42D4C957F2D + 1)) >> np.uint64(64 - width_bits)).astype(np.int64)


def bit_map(found: DataFrame, cell: Column | str, rows: int = 1, width_bits: int = WIDTH_BITS) -> np.ndarray:
    """Collect the cells that occur in ``found``, packed 64 to a number before they leave the executors."""
    cell = F.col(cell) if isinstance(cell, str) else cell
    packed = found.select(F.shiftright(cell, 6).alias("at"), cell.bitwiseAND(F.lit(63)).cast("int").alias("bit"))
    packed = packed.groupBy("at").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits")).toArrow().to_pandas()
    out = np.zeros(rows << (width_bits - 6), dtype=np.uint64)
    out[packed["at"].to_numpy(np.int64)] = packed["bits"].to_numpy(np.int64).view(np.uint64)
    return out


def is_set(bits: np.ndarray, cell: np.ndarray) -> np.ndarray:
    return (bits[cell >> 6] >> (cell & 63).astype(np.uint64)) & np.uint64(1) == 1
