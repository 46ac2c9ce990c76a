"""64-bit similarity fingerprints (SimHash) of texts.

The bits of all shingle hashes of a text vote, so texts that share most
shingles differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

SHINGLE_WORDS, HASH_SEED = 3, 42
#: Hashes whose bits are counted at once; longer texts take several turns.
BLOCK = 1 << 16


def fingerprint(text: str | None, width: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text, unsigned: a bit is 1 if it is set in over
    half of the shingle hashes. Case is ignored for A to Z, shingles that
    repeat count each time, and a text without words has fingerprint 0."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - width + 1)
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[:n].tolist(), ends[-n:].tolist())
    hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in spans), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for i in range(0, n, BLOCK):
        bits = np.unpackbits(hashes[i:i + BLOCK].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


@F.pandas_udf(LongType())
def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in batches:
        found = np.fromiter((fingerprint(t) for t in texts), np.uint64, len(texts))
        yield pd.Series(found.view(np.int64))
