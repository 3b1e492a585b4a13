"""Group spelling variants: words that differ from a much more frequent one by a single edit.

Two words one edit apart share the first half of either, or the second half. So the vocabulary is indexed
in both reading directions: each half is matched exactly from its end of the word, and then extended over
the other half with one edit. Matches are intervals of suffix ranks in an FM-index over the delimited words.

Blocks of neighbouring words, in order of their beginnings or of their endings, get an index each. A
word is only searched for in the blocks that can hold its half, so the work grows with the vocabulary.
"""

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indicus.llm.words import utf8
from indicus.session import work_dir, written

#: A word is a run of these letters; A-Z are lower-cased.
LETTERS = "A-Za-zÀ-ÿ"
BLOCK_WORDS, SAMPLE_PER_BLOCK = 1 << 15, 100
#: Words counted in a task before they are passed on, and words searched for at a time.
COUNTED, SEARCHED = 500_000, 4_096


class Index:
    """An FM-index over distinct words, each read from its last letter to its first.

    So extending a match leftwards in the index goes rightwards in the words.
    """

    def __init__(self, words: list[str]):
        self.n_words = len(words)
        text = np.frombuffer(("\0" + "\0".join(w[::-1] for w in words) + "\0").encode("utf-32-le"), "<u4")
        self.letters, codes = np.unique(text, return_inverse=True)
        n = self.size = len(codes)
        ends = np.flatnonzero(codes == 0)
        to_end = ends[np.searchsorted(ends, np.arange(n))] - np.arange(n)
        # suffixes are sorted up to the next delimiter by doubling; equal ones stay in the order of the text
        rank, width = codes.astype(np.int64), 1
        while width <= to_end.max():
            more = np.zeros(n, np.int64)
            inside = np.flatnonzero(to_end >= width)
            more[inside] = rank[inside + width] + 1
            rank, width = np.unique(rank * (n + 1) + more, return_inverse=True)[1], 2 * width
        order = np.argsort(rank, kind="stable")
        self.before = codes[order - 1]  # the letter before each suffix; the text counts as a ring
        self.word = np.searchsorted(ends, order) - 1
        self.by_letter = np.sort(self.before * np.int64(n + 1) + np.arange(n))
        last = np.argsort(self.before, kind="stable")
        self.previous = np.full(n, -1)  # the place of the same letter before this one
        same = self.before[last[1:]] == self.before[last[:-1]]
        self.previous[last[1:][same]] = last[:-1][same]

    def codes(self, word: str) -> np.ndarray:
        """The letters' numbers; one that no suffix is preceded by if the index lacks the letter."""
        points = np.frombuffer(word.encode("utf-32-le"), "<u4")
        at = np.minimum(np.searchsorted(self.letters, points), len(self.letters) - 1)
        return np.where(self.letters[at] == points, at, len(self.letters) + 1)

    def extend(self, low: np.ndarray, high: np.ndarray, letter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals of suffix ranks after one more letter."""
        base = letter * np.int64(self.size + 1)
        return np.searchsorted(self.by_letter, base + low), np.searchsorted(self.by_letter, base + high)

    def next_letters(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Of each interval, by its number, the letters that can follow: those in it or, if it is long, all."""
        n, short = high - low, high - low <= len(self.letters)
        count = np.where(short, n, len(self.letters) - 1)
        which = np.repeat(np.arange(len(low)), count)
        step = np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count)
        place = np.where(short[which], low[which] + step, 0)
        letter = np.where(short[which], self.before[place], step + 1)
        fits = (letter > 0) & (~short[which] | (self.previous[place] < low[which]))
        return which[fits], letter[fits]

    def one_edit_away(self, queries: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(query, word) for all words that a single edit after the first ``exact`` letters turns a query into."""
        coded = [self.codes(q) for q in queries]
        sizes = np.array([len(c) for c in coded])
        starts, letters = np.cumsum(sizes) - sizes, np.append(np.concatenate(coded), [-1, -1])

        def letter(q, i):
            return np.where(i < sizes[q], letters[starts[q] + np.minimum(i, sizes[q])], -1)

        # q: query, i: letters of it that are done, low and high: the words that begin so
        q, i = np.arange(len(queries)), np.zeros(len(queries), np.int64)
        low, high = np.zeros(len(q), np.int64), np.full(len(q), self.n_words + 1)
        edited, found = [], []
        while len(q):
            free = np.flatnonzero(i >= exact[q])
            fq, fi, fl, fh = q[free], i[free], low[free], high[free]
            # of equal letters in a row, the last is the one left out or doubled, so each word is found once
            out = (fi < sizes[fq]) & (letter(fq, fi) != letter(fq, fi + 1))
            edited.append((fq[out], fi[out] + 1, fl[out], fh[out]))
            which, new = self.next_letters(fl, fh)
            other = new != letter(fq, fi)[which]
            which, new = which[other], new[other]
            nl, nh = self.extend(fl[which], fh[which], new)
            edited.append((fq[which], fi[which], nl, nh))
            swap = fi[which] < sizes[fq[which]]
            edited.append((fq[which][swap], fi[which][swap] + 1, nl[swap], nh[swap]))
            q, i, low, high = self._advance(q, i, low, high, sizes, letter)
        q, i, low, high = (np.concatenate(x) for x in zip(*edited))
        while len(q):
            done = i == sizes[q]
            first, last = self.extend(low[done], high[done], np.zeros(int(done.sum()), np.int64))
            whole = last > first  # a delimiter follows; words are distinct, so there is one
            found.append((q[done][whole], self.word[self.by_letter[first[whole]]]))
            q, i, low, high = self._advance(q, i, low, high, sizes, letter)
        return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, np.int64),) * 2

    def _advance(self, q, i, low, high, sizes, letter):
        """Match the next letter of every query that has one, and keep those still found."""
        more = i < sizes[q]
        q, i = q[more], i[more]
        low, high = self.extend(low[more], high[more], letter(q, i))
        left = high > low
        return q[left], i[left] + 1, low[left], high[left]


def count_words(docs: DataFrame, text: str = "text", min_letters: int = 6, min_count: int = 5) -> DataFrame:
    """``word`` and ``n`` for the words with enough letters that occur often enough in all texts together."""
    run = re.compile(f"[{LETTERS}]{{{min_letters},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()

        def row():
            return pa.record_batch([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())], names=["word", "n"])

        for batch in batches:
            for t in utf8(batch.column(0)):
                seen.update(run.findall(t.lower().decode()))
                if len(seen) > COUNTED:
                    yield row()
                    seen.clear()
        yield row()

    counts = docs.select(text).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counts.where(F.col("n") >= min_count)


def near_words(words: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``words`` with ``n_near``, the number of words one edit away, and ``best``: ``less`` (minus n) and
    ``word`` of the most frequent of them, the first in code-point order among equals.

    ``words`` has distinct words of two letters or more, with their counts ``n``, and is read twice.
    """
    total = words.count()
    blocks = total // block_words + 1
    share = min(1.0, blocks * SAMPLE_PER_BLOCK / max(total, 1))
    sample = [r[0] for r in words.where(F.pmod(F.xxhash64("word"), F.lit(1 << 30)) < int(share * (1 << 30))).select("word").collect()]
    cuts = []
    for side in (1, -1):
        ordered = sorted(w[::side] for w in sample)
        cuts.append([ordered[len(ordered) * k // blocks] for k in range(1, blocks)] if ordered else [])

    def exact_letters(word: str, side: int) -> int:
        return len(word) // 2 if side == 0 else len(word) - len(word) // 2

    @F.arrow_udf("array<struct<side:int,block:int,own:boolean>>")
    def places(batch: pa.Array) -> pa.Array:
        out = []
        for word in batch.to_pylist():
            row = []
            for side, read in enumerate((word, word[::-1])):
                half, own = read[: exact_letters(word, side)], bisect_right(cuts[side], read)
                for b in range(bisect_right(cuts[side], half), bisect_right(cuts[side], half + "\U0010FFFF") + 1):
                    row.append({"side": side, "block": b, "own": b == own})
            out.append(row)
        return pa.array(out, pa.list_(pa.struct([("side", pa.int32()), ("block", pa.int32()), ("own", pa.bool_())])))

    def search(table: pa.Table) -> pa.Table:
        side, asked, counts = table["side"][0].as_py(), table["word"].to_pylist(), table["n"].to_numpy()
        own = np.flatnonzero(table["own"].to_numpy())
        stored = [asked[k] for k in own.tolist()]
        order = np.empty(len(own), np.int64)
        order[sorted(range(len(own)), key=stored.__getitem__)] = np.arange(len(own))
        n_near, best = np.zeros(len(asked), np.int64), np.full(len(asked), -1)
        index = Index([w[:: 1 - 2 * side] for w in stored]) if stored else None
        for start in range(0, len(asked) if index else 0, SEARCHED):
            part = asked[start : start + SEARCHED]
            q, w = index.one_edit_away([x[:: 1 - 2 * side] for x in part], np.array([exact_letters(x, side) for x in part]))
            if side:  # those with the same first half are found by their beginnings
                new = [part[a][: len(part[a]) // 2] != stored[b][: len(part[a]) // 2] for a, b in zip(q.tolist(), w.tolist())]
                q, w = q[new], w[new]
            n_near[start : start + len(part)] = np.bincount(q, minlength=len(part))
            by = np.lexsort((order[w], -counts[own[w]], q))
            q, w = q[by], w[by]
            first = np.flatnonzero(np.diff(q, prepend=-1))
            best[start + q[first]] = own[w[first]]
        none = best < 0
        return pa.table([table["word"], table["n"], pa.array(n_near), pa.array(-counts[best], mask=none),
                         pa.array([None if b < 0 else asked[b] for b in best.tolist()], pa.string())],
                        names=["word", "n", "n_near", "less", "near"])

    dealt = words.select("word", "n", F.explode(places("word")).alias("p")).select("word", "n", "p.*")
    found = dealt.groupBy("side", "block").applyInArrow(search, "word string, n long, n_near long, less long, near string")
    best = F.min(F.when(F.col("near").isNotNull(), F.struct("less", F.col("near").alias("word"))))
    return found.groupBy("word", "n").agg(F.sum("n_near").alias("n_near"), best.alias("best"))


def spelling_variants(docs: DataFrame, text: str = "text", min_letters: int = 6, min_count: int = 5, times: int = 5,
                      block_words: int = BLOCK_WORDS) -> DataFrame:
    """Every word of the texts that is long and frequent enough, with the word it is a variant of.

    Returns ``word``, ``n``, ``n_near`` (words one inserted, deleted or replaced letter away), ``form`` and
    ``form_n``: the most frequent of those, if it is at least ``times`` as frequent as the word, else null;
    and ``root``, the last word reached through the forms (without a form, the word itself). Among equally
    frequent words the first in code-point order counts.

    Null and empty texts have no words, repeated rows count as often as they occur, and other columns
    aren't read. A word may have any length.
    """
    words = near_words(written(count_words(docs, text, min_letters, min_count), "spelling"), block_words)
    form = F.when(-F.col("best.less") >= times * F.col("n"), F.col("best"))
    words = written(words.select("word", form["word"].alias("form"), "n", "n_near", (-form["less"]).alias("form_n")), "spelling")
    # each round doubles the steps taken; a form is several times as frequent, so chains are short
    path, k = work_dir(docs.sparkSession, "spelling_roots"), 0
    roots = words.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        roots.write.parquet(f"{path}/{k}")
        roots = docs.sparkSession.read.parquet(f"{path}/{k}")
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            break
        roots, k = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), k + 1
    return words.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
