"""Score texts with a log-bilinear language model, trained by noise-contrastive estimation.

A token's probability is that of its class, given what precedes it, times that of the token within its
class. Both are log-bilinear: a context is a sum of vectors, whose product with the vector of each outcome,
plus a bias, is the outcome's score. The class depends on the previous token's class and on the last very
frequent word, which tells the language; the token within the class on the latter.

Very frequent words are classes of their own, the other words are classed by their endings. There are about
as many classes as words in a class, so both grow with the square root of the vocabulary. The words of
each class are learnt in a task of their own. One matrix product a model gives all normalised
log-probabilities, and a text is scored by looking its tokens up. Rare words share one place in
their class, by smoothed counts.
"""

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indicus.llm.words import utf8
from indicus.session import work_dir

#: The end of a text, counted as a token.
END = b""
#: Words with vectors of their own: those seen SEEN times, and as many as fit into each task. The others are joined.
FREQUENT, SEEN = 100_000, 5
SIZE, NOISE, STEPS, RATE = 24, 10, 200, 0.05


@dataclass
class Words:
    """The frequent words by number. Numbers from ``len(number)`` on stand for the other words of each class.

    Classes below ``own`` are the end of a text and the most frequent words; 0 also stands for its start.
    """

    number: dict[bytes, int]
    counts: np.ndarray
    classes: np.ndarray
    own: int
    n_classes: int

    def ending(self, word: bytes) -> int:
        """The class of a word that isn't one of its own."""
        return self.own + zlib.crc32(word[-3:]) % (self.n_classes - self.own)

    def of_text(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
        """Of each token, with the end, its number and class, the last very frequent word before it and the
        previous token's class; and the words that are not frequent."""
        words = text.lower().split()
        numbers = np.fromiter(map(self.number.get, [*words, END], repeat(-1)), np.int64, len(words) + 1)
        classes, at = self.classes[numbers], np.flatnonzero(numbers < 0)
        rare = [words[i] for i in at.tolist()]
        classes[at] = np.fromiter(map(self.ending, rare), np.int64, len(rare))
        numbers[at] = len(self.number) + classes[at]
        last = np.maximum.accumulate(np.where((classes > 0) & (classes < self.own), np.arange(len(classes)), -1))
        frequent = np.where(last < 0, 0, classes[last])
        return numbers, classes, np.append(0, frequent[:-1]), np.append(0, classes[:-1]), rare


def frequent_words(rows: list[tuple[bytes, int]]) -> Words:
    """``rows`` of words and counts, most frequent first."""
    counts = dict(rows)
    counts.setdefault(END, 0)
    n_classes = max(8, isqrt(len(counts)))
    own = min(max(3, n_classes // 12), len(counts))
    out = Words({w: i for i, w in enumerate(counts)}, np.array([*counts.values(), *[0] * n_classes], np.float64), np.empty(0), own, n_classes)
    classes = {END: 0} | {w: i for i, w in enumerate([w for w in counts if w != END][: own - 1], 1)}
    out.classes = np.array([classes[w] if w in classes else out.ending(w) for w in counts] + list(range(n_classes)), np.int64)
    return out


def train(counts: np.ndarray, seed: int = 0) -> np.ndarray:
    """Normalised log10-probabilities of each outcome in each context, a row for each pair of contexts.

    ``counts`` (first context, second context, outcome) say how often each was seen; each outcome counts half
    a time more, spread like the contexts. Noise comes from the outcomes' overall shares; its expectation is
    used in place of random draws.
    """
    rng = np.random.default_rng(seed)
    firsts, seconds, outcomes = counts.shape
    flat = counts.reshape(-1, outcomes).astype(np.float32)
    total = flat.sum(dtype=np.float64) + 0.5 * outcomes
    share = (flat.sum(axis=0, dtype=np.float64) + 0.5) / total
    noise = np.log(NOISE * share).astype(np.float32)
    seen = np.flatnonzero(flat.any(axis=1))
    flat, one, two = flat[seen], seen // seconds, seen % seconds
    data = (flat + 0.5 * flat.sum(axis=1, keepdims=True) / max(flat.sum(dtype=np.float64), 1)).astype(np.float32) / np.float32(total)
    spread = np.outer(data.sum(axis=1), NOISE * share).astype(np.float32)
    pick = [np.eye(n, dtype=np.float32)[x] for n, x in ((firsts, one), (seconds, two))]
    model = [rng.normal(0, 0.1, (n, SIZE)).astype(np.float32) for n in (firsts, seconds, outcomes)]
    model.append(np.log(share).astype(np.float32))
    mean, square = [np.zeros_like(m) for m in model], [np.zeros_like(m) for m in model]
    for step in range(1, STEPS + 1 if len(seen) else 1):
        first, second, target, bias = model
        context = first[one] + second[two]
        real = 1 / (1 + np.exp(np.minimum(noise - context @ target.T - bias, 80)))  # chance that an outcome is no noise
        error = real * (data + spread) - data
        back = error @ target
        slopes = [pick[0].T @ back, pick[1].T @ back, error.T @ context, error.sum(axis=0)]
        for k, g in enumerate(slopes):
            mean[k] = 0.9 * mean[k] + 0.1 * g
            square[k] = 0.99 * square[k] + 0.01 * g * g
            model[k] = model[k] - RATE * min(1, 4 * (1 - step / (STEPS + 1))) * (mean[k] / (1 - 0.9**step)) / (
                np.sqrt(square[k] / (1 - 0.99**step)) + 1e-10)
    first, second, target, bias = model
    score = ((first[:, None] + second[None]).reshape(-1, SIZE) @ target.T + bias).astype(np.float64)
    score -= score.max(axis=1, keepdims=True)
    return (score - np.log(np.exp(score).sum(axis=1, keepdims=True))) / np.log(10)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        seen: Counter = Counter()
        for text in utf8(batch.column(0)):
            seen.update(text.lower().split())
            seen[END] += 1
        yield pa.record_batch([pa.array(list(seen), pa.binary()), pa.array(list(seen.values()), pa.int64())], names=["word", "n"])


def _count_contexts(words: Words):
    """How often each class (``class`` -1) and each word of a class was seen in each context."""
    own, k = words.own, words.n_classes

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_class, by_word = np.zeros(own * k * k, np.int64), np.zeros(len(words.classes) * own, np.int64)
        for batch in batches:
            found = [words.of_text(t)[:4] for t in utf8(batch.column(0))]
            if found:
                numbers, classes, last, previous = (np.concatenate(x) for x in zip(*found))
                by_class += np.bincount((last * k + previous) * k + classes, minlength=len(by_class))
                by_word += np.bincount(numbers * own + last, minlength=len(by_word))
        by_word[np.repeat(words.classes < own, own)] = 0  # the only words of their classes
        for seen, classes in ((by_class, None), (by_word, words.classes)):
            cells = np.flatnonzero(seen)
            of = np.full(len(cells), -1) if classes is None else classes[cells // own]
            yield pa.record_batch([pa.array(of, pa.int32()), pa.array(cells), pa.array(seen[cells])], names=["class", "cell", "n"])

    return count


def _train_group(own: int, k: int, n_words: int):
    """Train the model of the classes (``class`` -1) or that of the words of one class, from the cells counted."""

    def fit(cells: pa.Table) -> pa.Table:
        of, at, n = cells["class"][0].as_py(), cells["cell"].to_numpy(), cells["n"].to_numpy()
        if of < 0:
            numbers, counts = np.arange(k), np.zeros((own, k, k), np.float32)
            counts.reshape(-1)[at] = n
        else:  # with one number for all other words of the class
            numbers, place = np.unique(np.append(at // own, n_words + of), return_inverse=True)
            counts = np.zeros((own, 1, len(numbers)), np.float32)
            counts[at % own, 0, place[:-1]] = n
        logs = train(counts).astype("<f4")
        return pa.table({"class": pa.array([of], pa.int32()), "numbers": pa.array([numbers.astype("<i8").tobytes()]), "logs": pa.array([logs.tobytes()])})

    return fit


@dataclass
class Model:
    """Log10-probabilities of each class by the two contexts before it, and of each number within its class by
    the last very frequent word; what the counts of a class's other words are divided by, as a logarithm; and
    the number of all training tokens and of distinct ones, whose counts are in the table ``counts``."""

    words: Words
    class_logs: np.ndarray
    word_logs: np.ndarray
    others: np.ndarray
    total: int
    distinct: int
    counts: DataFrame


def learn(texts: DataFrame, path: str) -> Model:
    """Train a model on the only column of ``texts``. Counts are kept in the new folder ``path``."""
    spark = texts.sparkSession
    texts.mapInArrow(_count_words, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")).write.parquet(f"{path}/words")
    counts = spark.read.parquet(f"{path}/words")
    top = counts.where((F.col("n") >= SEEN) | (F.col("word") == F.lit(END))).orderBy(F.desc("n"), "word").limit(FREQUENT).toArrow()
    words = frequent_words(list(zip(top["word"].to_pylist(), top["n"].to_pylist())))
    own, k, n_words = words.own, words.n_classes, len(words.number)

    cells = texts.mapInArrow(_count_contexts(words), "class int, cell long, n long").groupBy("class", "cell").agg(F.sum("n").alias("n"))
    cells.groupBy("class").applyInArrow(_train_group(own, k, n_words), "class int, numbers binary, logs binary").write.parquet(f"{path}/models")
    class_logs, word_logs = np.full((own * k, k), -np.log10(k), np.float32), np.zeros((len(words.classes), own), np.float32)
    for of, numbers, logs in spark.read.parquet(f"{path}/models").toLocalIterator():
        logs = np.frombuffer(logs, "<f4")
        if of < 0:
            class_logs = logs.reshape(-1, k)
        else:
            word_logs[np.frombuffer(numbers, "<i8")] = logs.reshape(own, -1).T

    @F.arrow_udf("int")
    def class_of(batch: pa.Array) -> pa.Array:
        return pa.array([-1 if w in words.number else words.ending(w) for w in batch.to_pylist()], pa.int32())

    sizes = {r["class"]: (r["n"], r["v"]) for r in counts.groupBy(class_of("word").alias("class")).agg(
        F.sum("n").alias("n"), F.count("*").alias("v")).collect()}
    n, v = np.array([sizes.get(c, (0, 0)) for c in range(k)], np.float64).T
    return Model(words, class_logs, word_logs, np.log10(n + 0.5 * (v + 1)), sum(n for n, _ in sizes.values()), sum(v for _, v in sizes.values()), counts)


def _scorer(model: Model):
    """Tokens, those among the frequent words and their log10(count + 0.5), the text's log-probability but for
    the counts of the other words, and these words."""
    kind = pa.struct([("n_tokens", pa.int64()), ("n_known", pa.int64()), ("counts", pa.float64()),
                      ("model", pa.float64()), ("rare", pa.list_(pa.binary()))])
    words, class_logs = model.words, model.class_logs
    n_words = len(words.number)
    known, logs, word_logs = words.counts > 0, np.log10(words.counts + 0.5), model.word_logs.copy()
    logs[n_words:] = 0
    word_logs[n_words:] -= model.others[:, None].astype(np.float32)
    word_logs[n_words] = 0  # no other word is in the class of the end

    @F.arrow_udf("n_tokens long, n_known long, counts double, model double, rare array<binary>")
    def score(texts: pa.Array) -> pa.Array:
        out = []
        for text in utf8(texts):
            numbers, classes, last, previous, rare = words.of_text(text)
            by_model = class_logs[last * words.n_classes + previous, classes].sum(dtype=np.float64) + word_logs[numbers, last].sum(dtype=np.float64)
            out.append((len(numbers), int(known[numbers].sum()), float(logs[numbers].sum()), float(by_model), rare))
        return pa.StructArray.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*out), kind)], fields=list(kind)) if out else pa.array([], kind)

    return score


def score_texts(docs: DataFrame, training: Column, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` of ``docs`` (by default all) with the model's log10-probability ``score`` of each
    text, and ``n_tokens``, ``n_known`` (those seen in training), ``train_tokens`` and ``base_score``, the
    text's log10-probability by smoothed word counts alone.

    The rows where ``training`` holds are learnt from. Words are lower-cased (A-Z) and end at ASCII
    whitespace; each text has an end token. A null text is an empty one, which only has its end. All words
    never seen in training count as one in each class. Without training texts, all classes are equally likely. Repeated
    rows are scored, and learnt from, as often as they occur. New columns replace those of the same name.
    """
    spark, path = docs.sparkSession, work_dir(docs.sparkSession, "language_model")
    model = learn(docs.where(training).select(text), path)

    columns = docs.columns if keep is None else keep
    scored = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"), F.monotonically_increasing_id().alias("id"),
                         _scorer(model)(F.col(text)).alias("s"))
    scored.write.parquet(f"{path}/scored")
    scored = spark.read.parquet(f"{path}/scored")
    rare = scored.select("id", F.explode("s.rare").alias("word")).join(model.counts, "word", "left").groupBy("id").agg(
        F.count("n").alias("known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + F.lit(0.5))).alias("logs"))
    known, logs = F.coalesce("known", F.lit(0)), F.col("s.counts") + F.coalesce("logs", F.lit(0.0))
    new = {"n_tokens": F.col("s.n_tokens"), "n_known": F.col("s.n_known") + known, "train_tokens": F.lit(model.total).cast("long"),
           "base_score": logs - F.col("s.n_tokens") * F.lit(float(np.log10(model.total + 0.5 * (model.distinct + 1)))),
           "score": F.col("s.model") + F.coalesce("logs", F.lit(0.0))}
    return scored.join(rare, "id", "left").select(*[F.col("row")[c].alias(c) for c in columns if c not in new],
                                                  *[c.alias(k) for k, c in new.items()])
