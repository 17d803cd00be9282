"""Document fingerprints from closed syncmers: anchors that depend on a few bytes only, kept with their positions."""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlens.llm.text_blocks import mix

#: A window of K bytes is an anchor if the least of its S-byte parts lies at one of its ends.
K, S = 24, 8
#: Texts with fewer than FEW such anchors also keep anchors of FINE_K bytes; any 15 bytes hold at least one of these.
FINE_K, FEW = 12, 16
#: Anchors that a fingerprint keeps: those with the least hashes.
KEPT = 64
#: Positions are stored in steps of so many bytes.
STEP = 16
_LOW = np.uint64((1 << 24) - 1)


def closed_syncmers(data: np.ndarray, k: int = K) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of all closed syncmers of ``k`` bytes in a byte array, in order of position."""
    n = len(data) - k + 1
    if n < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    eights = np.ndarray(len(data) - 7, "<u8", np.ascontiguousarray(data), strides=(1,))
    parts = mix(eights)
    span, least = 1, parts
    while span * 2 <= k - S + 1:
        least, span = np.minimum(least[:-span], least[span:]), span * 2
    rest = k - S + 1 - span
    least = np.minimum(least[: len(least) - rest], least[rest:]) if rest else least
    at = np.flatnonzero((least[:n] == parts[:n]) | (least[:n] == parts[k - S : k - S + n]))
    hashes = parts[at]
    for place in range(S, k, 8):
        hashes = mix(hashes ^ eights[at + min(place, k - 8)])
    return at, hashes


def fingerprint(text: bytes, k: int = K) -> np.ndarray:
    """The anchors with the least hashes, ascending: 40 bits of hash and 24 of the first position.

    A text without an anchor is one anchor itself; an empty text has an empty fingerprint.
    """
    at, hashes = closed_syncmers(np.frombuffer(text, np.uint8), k)
    if text and not len(at):
        at, hashes = np.zeros(1, np.int64), np.frombuffer(hashlib.blake2b(text, digest_size=8).digest(), np.uint64)
    hashes, first = np.unique(hashes >> np.uint64(24), return_index=True)
    return (hashes[:KEPT] << np.uint64(24)) | (np.minimum(at[first[:KEPT]] // STEP, int(_LOW)).astype(np.uint64))


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """About how much of the two texts is shared, from 0 to 1.

    Among the least hashes of both fingerprints, those count as shared that stand in both and are shifted by about as
    much as the median one, so that chance finds elsewhere in a text don't count.
    """
    if not len(one) or not len(other):
        return float(len(one) == len(other))
    a, b = one >> np.uint64(24), other >> np.uint64(24)
    full = [x[-1] for x in (a, b) if len(x) == KEPT]
    highest = min(full) if full else max(a[-1], b[-1])  # up to here both know all their anchors
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    seen = a[i] <= highest
    i, j = i[seen], j[seen]
    if not len(i):
        return 0.0
    shift = (one[i] & _LOW).astype(np.int64) - (other[j] & _LOW).astype(np.int64)
    reach = max(8, int(max((one & _LOW).max(), (other & _LOW).max())) // 8)
    shared = int((np.abs(shift - np.median(shift)) <= reach).sum())
    return 2 * shared / (int((a <= highest).sum()) + int((b <= highest).sum()))


def to_text(text: bytes) -> str:
    """The fingerprint of a text in Base64; after a full stop follow the finer anchors of a text with few others."""
    sets = [fingerprint(text)]
    if len(sets[0]) < FEW:
        sets.append(fingerprint(text, FINE_K))
    return ".".join(base64.b64encode(anchors.astype("<u8").tobytes()).decode() for anchors in sets)


def text_likeness(one: str, other: str) -> float:
    """Likeness of two fingerprints that :func:`to_text` wrote, by the finest anchors that both have."""
    finest = list(zip(one.split("."), other.split("."), strict=False))[-1]
    return likeness(*(np.frombuffer(base64.b64decode(anchors), "<u8") for anchors in finest))


def fingerprint_of(text: Column) -> Column:
    """Fingerprint of each whole text as a string; equal texts have equal ones. NULL counts as an empty text."""

    @F.pandas_udf("string")
    def compute(texts: pd.Series) -> pd.Series:
        with np.errstate(over="ignore"):
            return pd.Series([to_text(text.encode()) for text in texts], dtype=object)

    return compute(F.coalesce(text, F.lit("")))


def likeness_of(one: Column, other: Column) -> Column:
    """About how much of two texts is shared, from 0 to 1, by their fingerprints; an empty text is like an empty one only."""

    @F.pandas_udf("double")
    def compute(ones: pd.Series, others: pd.Series) -> pd.Series:
        return pd.Series([text_likeness(a, b) for a, b in zip(ones, others, strict=True)], dtype=float)

    return compute(one, other)
