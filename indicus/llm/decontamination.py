"""Find benchmark texts that occur verbatim in training documents, with suffix arrays.

Every task indexes its documents in shards: it numbers the words that occur in a benchmark item,
sorts the suffixes that could hold a match, and looks every suffix of every item up by binary
search, one word deeper at a time. That gives each place's longest verbatim match. A document lies
in one shard as a whole, so nothing is shuffled.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indicus.llm.words import covered, utf8
from indicus.session import work_dir

#: Words are runs of digits, lower-cased letters a-z and all characters beyond ASCII.
WORD_BYTES = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()

#: Most bytes of item texts that are sent to the tasks at once; more items take more passes.
ITEM_BYTES = 32 << 20
#: Bytes of text indexed by one suffix array, unless a single document is longer.
SHARD_BYTES = 8 << 20
#: Places expanded at once, so that very repetitive texts don't fill the memory.
PLACES = 1 << 20

MATCHES = "n_words long, n_hit long, matches array<struct<item_id:string,item_start:long,start:long,n_words:long>>"


class Items:
    """Benchmark items as word numbers, and their suffixes that are long enough to be searched."""

    def __init__(self, rows: list[tuple[str, bytes]], window: int):
        self.vocabulary: dict[bytes, int] = {}
        self.ids, tokens, starts, ends, needs, items = [], [], [], [], [], []
        at = 0
        for item_id, text in rows:
            words = text.translate(WORD_BYTES).split()
            if not words:
                continue
            need = min(window, len(words))
            tokens += [-1] + [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words]
            at += 1
            n = len(words) - need + 1
            starts += range(at, at + n)
            ends += [at + len(words)] * n
            needs += [need] * n
            items += [len(self.ids)] * n
            self.ids.append((item_id, at))
            at += len(words)
        self.tokens = np.array(tokens + [-1], np.int64)
        self.starts, self.ends, self.needs, self.items = (np.array(x, np.int64) for x in (starts, ends, needs, items))
        self.longest = int((self.ends - self.starts).max(initial=0))

    def numbers(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.vocabulary.get, words, repeat(-1)), np.int64, len(words))


def suffix_array(tokens: np.ndarray, places: np.ndarray, depth: int) -> np.ndarray:
    """``places`` sorted by the words that follow, ``depth`` words deep.

    Each round sorts the places still tied by their next three words, or fewer if their numbers need more
    bits than one key has.
    """
    padded = np.concatenate([tokens, np.full(depth + 3, -1)]) + 1
    bits = max(int(padded.max()).bit_length(), 1)
    step = min(3, 63 // bits)
    rank, order, tied = np.zeros(len(places), np.int64), np.arange(len(places)), np.arange(len(places))
    for d in range(0, depth, step):
        if len(tied) < 2:
            break
        who = order[tied]
        at = places[who] + d
        key = padded[at]
        for k in range(1, step):
            key = (key << bits) | padded[at + k]
        by = np.lexsort((key, rank[who]))
        who, key = who[by], key[by]
        order[tied] = who
        old = rank[who]
        new = np.concatenate([[True], (key[1:] != key[:-1]) | (old[1:] != old[:-1])])
        first = np.maximum.accumulate(np.where(new, np.arange(len(who)), 0))
        rank[who] = tied[first]
        alone = new & np.concatenate([new[1:], [True]])
        tied = tied[~alone]
    return places[order]


def _bound(column, low, high, value, right: bool):
    """Per search, the first place in [low, high) whose word is not below (or is above) ``value``."""
    low, high = low.copy(), high.copy()
    while (open_ := low < high).any():
        middle = (low + high) >> 1
        word = column(np.where(open_, middle, 0))
        below = (word <= value) if right else (word < value)
        low = np.where(open_ & below, middle + 1, low)
        high = np.where(open_ & ~below, middle, high)
    return low


def longest_matches(tokens: np.ndarray, items: Items) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Item suffix, place and length of every verbatim match that can't be extended either way."""
    none = (np.empty(0, np.int64),) * 3
    if not len(items.starts):
        return none
    # a suffix can hold a match only if enough words in a row occur in the items at all
    breaks = np.append(np.flatnonzero(tokens < 0), len(tokens))
    run = breaks[np.searchsorted(breaks, np.arange(len(tokens)))] - np.arange(len(tokens))
    places = np.flatnonzero(run >= items.needs.min())
    if not len(places):
        return none
    array = suffix_array(tokens, places, items.longest)
    padded = np.concatenate([tokens, np.full(items.longest + 1, -1)])
    found = []

    def add(suffix, low, high, length):
        """Keep places low..high of the array, a bounded number at a time."""
        keep = high > low
        suffix, low, count = suffix[keep], low[keep], (high - low)[keep]
        total = np.cumsum(count)
        for begin in range(0, int(total[-1]) if len(total) else 0, PLACES):
            k = np.arange(begin, min(begin + PLACES, total[-1]))
            which = np.searchsorted(total, k, side="right")
            place = array[low[which] + k - (total[which] - count[which])]
            s = suffix[which]
            before = items.tokens[items.starts[s] - 1]
            new = (before < 0) | (place == 0) | (tokens[place - 1] != before)  # else the match began earlier
            found.append((s[new], place[new], np.full(new.sum(), length)))

    suffix = np.arange(len(items.starts))
    low, high = np.zeros(len(suffix), np.int64), np.full(len(suffix), len(array))
    for depth in range(items.longest + 1):
        over = items.starts[suffix] + depth == items.ends[suffix]
        add(suffix[over], low[over], high[over], depth)
        suffix, low, high = suffix[~over], low[~over], high[~over]
        if not len(suffix):
            break
        word = items.tokens[items.starts[suffix] + depth]
        column = lambda k, d=depth: padded[array[k] + d]
        left = _bound(column, low, high, word, False)
        right = _bound(column, left, high, word, True)
        enough = items.needs[suffix] <= depth
        add(suffix[enough], low[enough], left[enough], depth)
        add(suffix[enough], right[enough], high[enough], depth)
        going = right > left
        suffix, low, high = suffix[going], left[going], right[going]
    return tuple(np.concatenate(x) for x in zip(*found)) if found else none


def _search(texts: list[bytes], items: Items) -> list[tuple]:
    """(words, words hit, matches) of each text; the texts form one shard."""
    numbers = [items.numbers(t.translate(WORD_BYTES).split()) for t in texts]
    sizes = np.array([len(x) for x in numbers], np.int64)
    begins = np.cumsum(sizes + 1) - sizes - 1
    apart = np.full(1, -1)
    tokens = np.concatenate([x for n in numbers for x in (n, apart)])
    suffix, place, length = longest_matches(tokens, items)
    hit = np.concatenate([[0], np.cumsum(covered(place, length, len(tokens)))])
    n_hit = hit[begins + sizes] - hit[begins]
    matches: list[list] = [[] for _ in texts]
    text = np.searchsorted(begins, place, side="right") - 1
    for t, s, p, n in zip(text.tolist(), suffix.tolist(), (place - begins[text]).tolist(), length.tolist()):
        item_id, item_at = items.ids[items.items[s]]
        matches[t].append({"item_id": item_id, "item_start": int(items.starts[s]) - item_at, "start": p, "n_words": n})
    return list(zip(sizes.tolist(), n_hit.tolist(), matches))


def _searcher(items: Items):
    kind = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("matches", pa.list_(pa.struct(
        [("item_id", pa.string()), ("item_start", pa.int64()), ("start", pa.int64()), ("n_words", pa.int64())])))])

    @F.arrow_udf(f"struct<{MATCHES.replace(' long', ':long').replace(' array', ':array')}>")
    def search(texts: pa.Array) -> pa.Array:
        out, shard, size = [], [], 0
        for text in utf8(texts):
            if shard and size + len(text) > SHARD_BYTES:
                out += _search(shard, items)
                shard, size = [], 0
            shard.append(text)
            size += len(text)
        out += _search(shard, items) if shard else []
        return pa.array([dict(zip(("n_words", "n_hit", "matches"), x)) for x in out], kind)

    return search


def find_contamination(docs: DataFrame, items: DataFrame, window: int = 10, text: str = "text",
                       item_id: str = "item_id", item_text: str = "text", into: str = "contamination") -> DataFrame:
    """``docs`` with a struct column ``into``: the number of words, how many of them lie in a
    verbatim match of at least ``window`` words with an item, and each longest match with its
    place in the item and in the document. An item of fewer words matches only as a whole.

    A null or empty text has no words; an item without words is never found; a null item id reads
    as an empty string. Rows are judged one by one, so repeated rows each get their result, and all
    columns of ``docs`` are kept (one named like ``into`` is replaced). Items are sent to the tasks
    in blocks of at most ``ITEM_BYTES``; with several blocks, each pass adds to the last one's matches.
    """
    texts = items.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("i"),
                         F.coalesce(F.col(item_text), F.lit("")).alias("t"))
    size = texts.agg(F.sum(F.octet_length("t"))).first()[0] or 0
    blocks = 1 + size // ITEM_BYTES
    spark = docs.sparkSession
    for k in range(blocks):
        rows = texts.where(F.pmod(F.xxhash64("i", "t"), F.lit(blocks)) == k).collect()
        found = _searcher(Items(sorted((r.i, r.t.encode()) for r in rows), window))(F.col(text))
        if k == 0:
            docs = docs.withColumn(into, found)
        else:
            docs = docs.withColumn(into, _merged(F.col(into), found))
        if k < blocks - 1:  # so that no task holds two blocks of items
            path = f"{work_dir(spark, 'decontamination')}/{k}"
            docs.write.parquet(path)
            docs = spark.read.parquet(path)
    return docs


def _merged(old, new):
    """Both structs' matches, and the words that either of them covers."""
    matches = F.concat(old["matches"], new["matches"])
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m["start"].alias("a"), (m["start"] + m["n_words"]).alias("b"))))
    hit = F.aggregate(
        spans, F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")),
        lambda s, x: F.struct((s["n"] + F.greatest(F.lit(0), x["b"] - F.greatest(s["end"], x["a"]))).alias("n"),
                              F.greatest(s["end"], x["b"]).alias("end")),
        lambda s: s["n"])
    return F.struct(old["n_words"].alias("n_words"), hit.alias("n_hit"), matches.alias("matches"))


def decontaminate(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """The documents that share no ``window`` words with an item, with their own columns only."""
    found = find_contamination(docs, items, window, into="_contamination")
    return found.where("_contamination.n_hit = 0").drop("_contamination")
