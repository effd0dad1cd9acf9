"""Text columns inside Arrow tasks.

``bytes.split()`` parts words at exactly the six ASCII white-space bytes
(0x20 and 0x09-0x0D) and ``bytes.lower()`` changes A-Z only, so UTF-8 text
needs no decoding for either.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import types as T

# Odd multipliers of two independent rolling hashes.
HASH_BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)


def column_bytes(batch: pa.RecordBatch, name: str) -> list[bytes]:
    """The UTF-8 bytes of a text column; null counts as empty."""
    return [x or b"" for x in batch.column(name).cast(pa.binary()).to_pylist()]


def arrow_schema(fields: T.StructType) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    return to_arrow_schema(fields)


@lru_cache(maxsize=128)
def _powers(base: int, bits: int) -> np.ndarray:
    """The first ``2 ** bits`` powers of ``base``, and one more."""
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(1 << bits, base, np.uint64)]), dtype=np.uint64)


def running_hash(hashes: np.ndarray, base: int = HASH_BASES[0]) -> tuple[np.ndarray, np.ndarray]:
    """Sums and factors from which any run's hash follows: ``(sums[end] - sums[start]) * factors[start]``."""
    size, bits = len(hashes), len(hashes).bit_length()
    sums = np.concatenate([[np.uint64(0)], np.cumsum(hashes * _powers(base, bits)[:size], dtype=np.uint64)])
    return sums, _powers(pow(base, -1, 1 << 64), bits)[:size + 1]


def run_hashes(hashes: np.ndarray, length: int, base: int = HASH_BASES[0]) -> np.ndarray:
    """A 64-bit hash of every run of ``length`` words, from the words' hashes."""
    if len(hashes) < length:
        return np.empty(0, np.uint64)
    sums, factors = running_hash(hashes, base)
    return (sums[length:] - sums[:-length]) * factors[:len(hashes) - length + 1]
