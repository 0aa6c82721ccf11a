"""A blocked Bloom filter that Spark fills and every task can ask.

Each key sets a few bits inside one 512-bit block, so a lookup touches one cache line. The filter
is the only thing broadcast and its size is bounded: more keys than it is made for only let more
misses through, which the exact join behind it removes."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most 512-bit blocks of a filter: 16 MB.
MAX_BLOCKS = 1 << 18
BITS_PER_KEY = 16
PROBES = 5


def bloom_filter(keys: DataFrame, column: str) -> np.ndarray:
    """Blocks (rows of eight 64-bit words) holding every 64-bit hash in ``column``; nulls are left
    out. Spark merges the bits of each word, so at most the filter itself reaches the driver."""
    keys = keys.select(F.col(column).alias("h")).where("h is not null")
    blocks = 1
    wanted = keys.count() * BITS_PER_KEY / 512
    while blocks < min(wanted, MAX_BLOCKS):
        blocks *= 2
    block = F.shiftrightunsigned("h", 45) % blocks
    bits = [F.shiftrightunsigned("h", 9 * i).bitwiseAND(511) for i in range(PROBES)]
    words = (
        keys.select(F.explode(F.array(*[F.struct((block * 8 + F.shiftright(bit, 6)).alias("w"), (bit % 64).cast("int").alias("b")) for bit in bits])).alias("x"))
        .select("x.w", F.expr("shiftleft(1L, x.b)").alias("m"))
        .groupBy("w")
        .agg(F.bit_or("m").alias("m"))
        .toPandas()
    )
    out = np.zeros(blocks * 8, np.uint64)
    out[words["w"].to_numpy(np.int64)] = words["m"].to_numpy(np.int64).view(np.uint64)
    return out.reshape(blocks, 8)


def might_contain(blocks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each unsigned 64-bit hash may be in the filter; never false for one that is."""
    block = (hashes >> np.uint64(45)) % np.uint64(len(blocks))
    found = np.ones(len(hashes), bool)
    for i in range(PROBES):
        bit = (hashes >> np.uint64(9 * i)) % np.uint64(512)
        found &= (blocks[block, bit // np.uint64(64)] >> (bit % np.uint64(64)) & np.uint64(1)).astype(bool)
    return found
