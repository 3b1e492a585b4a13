"""Remove passages that occurred earlier in the corpus, word for word.

Counting every window of words exactly would move several times the corpus. So a count-min sketch comes
first: each block of documents sketches its windows, as a sorted list of the cells they fall into; the
sketches are merged by range of cells, and each block hears which of its cells are hit more than once. A
cell never counts too few, so every repeated window is among them. A second pass groups only those
windows exactly. The sketch has as many ranges as the corpus needs and is never in one place.

Blocks hold documents in the order of their ids, so "earlier" means an earlier block or place in a block.
"""

from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indicus.llm.words import covered, utf8, window_hashes

BLOCK_BYTES = 8 << 20
#: Windows that fall into one range of the sketch, on average, and the cells of a range.
RANGE_WINDOWS, CELL_BITS = 4 << 20, 30

LISTS = pa.schema([("range", pa.int64()), ("block", pa.int64()), ("list", pa.binary())])
LISTS_SQL = "range long, block long, list binary"


def pack(values: np.ndarray) -> bytes:
    """Sorted numbers as differences, byte plane by byte plane, which the shuffle compresses well."""
    steps = np.diff(values, prepend=np.uint64(0)).astype("<u8")
    return steps.view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view("<u8").ravel(), dtype=np.uint64)


def _lists(rows: list[tuple[int, int, np.ndarray]]) -> pa.Table:
    ranges, blocks, lists = zip(*rows) if rows else ((), (), ())
    return pa.table([pa.array(ranges, pa.int64()), pa.array(blocks, pa.int64()),
                     pa.array([pack(x) for x in lists], pa.binary())], schema=LISTS)


def _among(values: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Which values are in the sorted array ``found``."""
    if not len(found):
        return np.zeros(len(values), bool)
    return found[np.minimum(np.searchsorted(found, values), len(found) - 1)] == values


class _Block:
    """The documents of a block in order, and the hashes of all their windows."""

    def __init__(self, table: pa.Table, size: int):
        table = table.combine_chunks()
        texts = utf8(table["text"].combine_chunks()) if table.num_rows else []
        ids = table["id"].to_pylist()
        order = sorted(range(len(ids)), key=lambda i: (ids[i] is not None, ids[i] or 0, texts[i]))
        self.ids, self.words = [ids[i] for i in order], [texts[i].split() for i in order]
        self.sizes = np.array([len(w) for w in self.words], np.int64)
        n = int(self.sizes.sum())
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, chain.from_iterable(self.words)), np.uint64, n)
        windows = window_hashes(hashes, size)
        ends = np.repeat(np.cumsum(self.sizes), self.sizes)
        self.starts = np.flatnonzero(np.arange(len(windows)) + size <= ends[: len(windows)])  # inside one document
        self.windows = windows[self.starts]
        self.number = table["block"][0].as_py() if table.num_rows else None

    def spread(self, ranges: int) -> tuple[np.ndarray, np.ndarray]:
        """Range and cell of every window."""
        return (self.windows % np.uint64(ranges)).astype(np.int64), self.windows >> np.uint64(64 - CELL_BITS)

    def estimated_repeated(self, replies: pa.Table, ranges: int) -> np.ndarray:
        """Which windows fall into cells that were hit more than once."""
        where, cells = self.spread(ranges)
        return self._told(replies, where, cells)

    def seen_earlier(self, replies: pa.Table, ranges: int) -> np.ndarray:
        """Which windows are in an earlier block."""
        return self._told(replies, self.spread(ranges)[0], self.windows)

    def _told(self, replies: pa.Table, where: np.ndarray, values: np.ndarray) -> np.ndarray:
        out = np.zeros(len(values), bool)
        order = np.argsort(where, kind="stable")
        edges = np.searchsorted(where[order], np.arange(int(where.max(initial=0)) + 2))
        for r, data in zip(replies["range"].to_pylist(), replies["list"].to_pylist()):
            if r + 1 < len(edges):
                mine = order[edges[r] : edges[r + 1]]
                out[mine] = _among(values[mine], unpack(data))
        return out


def _by_range(block: int, where: np.ndarray, values: np.ndarray) -> pa.Table:
    """The values as one sorted list for each range, each value twice at most."""
    order = np.lexsort((values, where))
    where, values = where[order], values[order]
    more = np.zeros(len(values), bool)
    more[2:] = (values[2:] == values[:-2]) & (where[2:] == where[:-2])
    where, values = where[~more], values[~more]
    cuts = np.flatnonzero(np.diff(where)) + 1
    parts = zip(np.split(where, cuts), np.split(values, cuts)) if len(values) else ()
    return _lists([(int(w[0]), block, v) for w, v in parts])


def _hit_twice(table: pa.Table) -> pa.Table:
    """Merge the sketches of a range; tell each block which of its cells are hit more than once."""
    lists = [unpack(x) for x in table["list"].to_pylist()]
    cells = np.sort(np.concatenate(lists))
    again = np.unique(cells[1:][cells[1:] == cells[:-1]])
    told = [np.unique(x[_among(x, again)]) for x in lists]
    return _lists([(r, b, x) for r, b, x in zip(table["range"].to_pylist(), table["block"].to_pylist(), told) if len(x)])


def _not_first(table: pa.Table) -> pa.Table:
    """Of the windows in a range, tell each block which ones an earlier block has."""
    lists = [unpack(x) for x in table["list"].to_pylist()]
    blocks = np.repeat(np.array(table["block"].to_pylist(), np.int64), [len(x) for x in lists])
    windows = np.concatenate(lists)
    order = np.lexsort((blocks, windows))
    later = order[1:][windows[order[1:]] == windows[order[:-1]]]
    out = []
    for b in np.unique(blocks[later]):
        out.append((table["range"][0].as_py(), int(b), np.sort(windows[later[blocks[later] == b]])))
    return _lists(out)


def _blocks(docs: DataFrame, doc_id: str, text: str) -> tuple[DataFrame, int]:
    """Documents numbered by blocks of about equal size in the order of ids, and their bytes of text."""
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    n = size // BLOCK_BYTES + 1
    shares = [k / n for k in range(1, n)]
    limits = docs.agg(F.percentile_approx(doc_id, shares, 100 * n)).first()[0] if shares else []
    limits = np.unique(np.array(limits or [], np.int64))

    @F.arrow_udf("long")
    def block(ids: pa.Array) -> pa.Array:
        known = ids.cast(pa.int64()).fill_null(np.iinfo(np.int64).min).to_numpy(zero_copy_only=False)
        return pa.array(np.searchsorted(limits, known), pa.int64())

    return docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"), block(doc_id).alias("block")), size


def remove_repeated_passages(docs: DataFrame, window: int = 20, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the words left, joined by spaces.

    A word goes if a window of ``window`` consecutive words that covers it also starts earlier: in a
    document with a smaller id, or earlier in the same one. All windows are taken from the input. Texts
    are compared word by word, whatever the whitespace between; shorter texts have no window and stay.

    Ids are whole numbers; null ones come first, and rows with equal ids are ordered by text. So of
    repeated rows one keeps its text. A null text has no words. Windows are told apart by 64-bit hashes:
    in a corpus of ten billion windows, about one is expected to meet a false partner.
    """
    blocks, size = _blocks(docs, doc_id, text)
    ranges = size // (6 * RANGE_WINDOWS) + 1

    def sketch(table: pa.Table) -> pa.Table:
        block = _Block(table, window)
        where, cells = block.spread(ranges)
        return _by_range(block.number, where, cells)  # two hits say as much as more

    def repeated(table: pa.Table, replies: pa.Table) -> pa.Table:
        block = _Block(table, window)
        kept = block.estimated_repeated(replies, ranges)
        windows = np.unique(block.windows[kept])
        return _by_range(block.number, (windows % np.uint64(ranges)).astype(np.int64), windows)

    def remove(table: pa.Table, replies: pa.Table) -> pa.Table:
        block = _Block(table, window)
        again = block.seen_earlier(replies, ranges)
        order = np.argsort(block.windows, kind="stable")
        again[order[1:][block.windows[order[1:]] == block.windows[order[:-1]]]] = True
        gone = covered(block.starts[again], window, int(block.sizes.sum()))
        ends = np.cumsum(block.sizes)
        n_removed, texts = [], []
        for words, end in zip(block.words, ends):
            mask = gone[end - len(words) : end]
            n_removed.append(int(mask.sum()))
            texts.append(b" ".join(words if not n_removed[-1] else [w for w, g in zip(words, mask.tolist()) if not g]))
        return pa.table([pa.array(block.ids, pa.int64()), pa.array(block.sizes, pa.int64()), pa.array(n_removed, pa.int64()),
                         pa.array(texts, pa.binary()).cast(pa.string())], names=["doc_id", "n_words", "n_removed", "text"])

    cells = blocks.groupBy("block").applyInArrow(sketch, LISTS_SQL).groupBy("range").applyInArrow(_hit_twice, LISTS_SQL)
    windows = blocks.groupBy("block").cogroup(cells.groupBy("block")).applyInArrow(repeated, LISTS_SQL)
    earlier = windows.groupBy("range").applyInArrow(_not_first, LISTS_SQL)
    return blocks.groupBy("block").cogroup(earlier.groupBy("block")).applyInArrow(
        remove, "doc_id long, n_words long, n_removed long, text string")
