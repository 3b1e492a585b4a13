"""Words of a text and hashes of word windows, for code that runs inside Arrow batches.

Texts arrive as UTF-8 bytes, a null text counts as empty. ``bytes.split`` cuts at the six ASCII
whitespace characters only, and ``bytes.lower`` changes A-Z only, whatever the language.
"""

import numpy as np
import pyarrow as pa

#: The same words for SQL functions: runs of anything but space, tab, newline, VT, FF and CR.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_BASE = np.uint64(0x9E3779B97F4A7C15)


def utf8(texts: pa.Array) -> list[bytes]:
    """The texts as bytes, with nulls as empty texts."""
    return [t or b"" for t in texts.cast(pa.binary()).to_pylist()]


def window_hashes(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit polynomial hash of every window of ``size`` consecutive words.

    Windows are put together from windows of 1, 2, 4, ... words, so the work grows with the
    logarithm of ``size``. Fewer words than ``size`` give no window.
    """
    n = len(word_hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out, done, part, width = np.zeros(n, np.uint64), 0, word_hashes, 1
    while done < size:
        if size & width:
            out = out * _BASE ** np.uint64(width) + part[done : done + n]
            done += width
        if done < size:
            part = part[:-width] * _BASE ** np.uint64(width) + part[width:]
            width *= 2
    return out


def covered(starts: np.ndarray, lengths: np.ndarray | int, n: int) -> np.ndarray:
    """Which of ``n`` words lie in at least one of the spans."""
    edges = np.zeros(n + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.subtract.at(edges, starts + lengths, 1)
    return np.cumsum(edges[:-1]) > 0
