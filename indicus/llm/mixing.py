"""Mix sources to target weights in blocks of equal length.

The documents of a source, in random order, form one stream of words, cut into blocks. Output shards
of equal numbers of slots draw how many blocks each source gives them from a multinomial distribution.
A source's slots, numbered through all shards, go through pseudorandom permutations of its blocks, one
per pass over the source, and a join brings the blocks of documents to their slots.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from indicus.llm.words import WORD_PATTERN
from indicus.session import work_dir

#: Slots of an output shard, as long as there are no more than SHARDS of them.
SHARD_SLOTS, SHARDS = 4096, 10_000
PART_ROWS = 1_000


@dataclass
class Source:
    name: str | None
    number: int
    size: int  # words
    target: float  # words
    blocks: int
    slots: int  # blocks that the mix takes, repeats counted


def target_words(sizes: list[int], weights: list[float], most_passes: float) -> list[float]:
    """Share all words by weight; what exceeds ``most_passes`` times a source goes to the others."""
    target, free = [0.0] * len(sizes), set(range(len(sizes)))
    left = float(sum(sizes))
    while free:
        per = left / sum(weights[i] for i in free)
        full = {i for i in free if per * weights[i] > most_passes * sizes[i]}
        for i in full or free:
            target[i] = float(most_passes * sizes[i]) if full else per * weights[i]
        left -= sum(target[i] for i in full)
        free -= full or free
    return target


def plan_sources(sizes: dict[str | None, int], weights: tuple[float, ...], most_passes: int, block_words: int) -> list[Source]:
    """Sources by name, null last, with the weights taken in turn."""
    names = sorted(sizes, key=lambda n: (n is None, n or ""))
    n_words = [sizes[n] for n in names]
    targets = target_words(n_words, [weights[i % len(weights)] for i in range(len(names))], most_passes)
    out = []
    for i, (name, size, target) in enumerate(zip(names, n_words, targets)):
        blocks = -(-size // block_words)
        slots = min(round(target * blocks / size), most_passes * blocks) if size else 0
        out.append(Source(name, i, size, target, blocks, slots))
    return out


def draw_shards(sources: list[Source], seed: int) -> list[tuple[int, int, int, int]]:
    """(shard, source, first slot, slots): multinomial draws by what each source still has to give.

    So the totals end at the sources' slots exactly, and no source gives more than it has.
    """
    rng = np.random.default_rng(seed)
    left = np.array([s.slots for s in sources], np.int64)
    given, total = np.zeros_like(left), int(left.sum())
    size, rows, shard = max(SHARD_SLOTS, -(-total // SHARDS)), [], 0
    while total:
        want = min(size, total)
        drawn = np.zeros_like(left)
        while want:  # what a source can't give is drawn again from the others
            rest = left - drawn
            more = np.minimum(rng.multinomial(want, rest / rest.sum()), rest)
            drawn += more
            want -= int(more.sum())
        rows += [(shard, i, int(given[i]), int(n)) for i, n in enumerate(drawn.tolist()) if n]
        given, left, total, shard = given + drawn, left - drawn, total - int(drawn.sum()), shard + 1
    return rows


def _permutations(sources: list[Source], most_passes: int, seed: int) -> list[tuple[int, int, int, int, int]]:
    """(source, pass, blocks, factor, shift): block = (factor * slot + shift) mod blocks."""
    rng, rows = np.random.default_rng(seed + 1), []
    for s in sources:
        for k in range(most_passes if s.blocks else 0):
            top = max(2, min(s.blocks, 2**62 // s.blocks))
            factor = int(rng.integers(1, top))
            while math.gcd(factor, s.blocks) > 1:
                factor = factor % top + 1
            rows.append((s.number, k, s.blocks, factor, int(rng.integers(0, s.blocks))))
    return rows


def _packed(docs: DataFrame, sources: list[Source], source: str, key: list, seed: int) -> DataFrame:
    """``docs`` (with ``_size``) with the source's number and the place of the first word in its stream."""
    spark = docs.sparkSession
    known = spark.createDataFrame([(s.name, s.number) for s in sources], "_name string, _source int")
    docs = docs.join(F.broadcast(known), F.col(source).cast("string").eqNullSafe(F.col("_name"))).drop("_name")
    docs = docs.withColumns({"_key": F.xxhash64(F.lit(seed), *key)})
    # the running sum is made in parts of a source, so that a large source isn't one task
    parts = docs.count() // PART_ROWS + 1
    docs = docs.withColumn("_part", F.pmod(F.shiftright("_key", 20), F.lit(parts)))
    sums = docs.groupBy("_source", "_part").agg(F.sum("_size").alias("sum"))
    before = Window.partitionBy("_source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("_source", "_part", F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy("_source", "_part").orderBy("_key", *key).rowsBetween(Window.unboundedPreceding, 0)
    return docs.withColumn("_end", F.sum("_size").over(inside)).join(starts, ["_source", "_part"]).withColumn(
        "_start", F.col("_start") + F.col("_end") - F.col("_size")).drop("_end", "_part", "_key")


class Mix:
    """A mix of ``docs`` by ``source``. All sources together keep their number of words.

    ``weights`` go to the sources in turn, by name and null last. A source is used at most
    ``most_passes`` times; what it can't give is shared among the others. Words are runs of anything
    but ASCII whitespace. Null and empty texts have no words and no part in the mix. The order is
    random by ``doc_id`` and text, so reruns agree; repeated rows are documents of their own.
    """

    def __init__(self, docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most_passes: int = 3, block_words: int = 64,
                 seed: int = 0, doc_id: str = "doc_id", text: str = "text", source: str = "source", keep: list[str] | None = None):
        """``keep`` names the columns that the results need; by default all."""
        spark = self.spark = docs.sparkSession
        keep = docs.columns if keep is None else keep
        key = F.xxhash64(F.col(doc_id).cast("string"), text)
        size = F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")
        row = F.struct(*[F.col(f"`{c}`") for c in keep])
        path = work_dir(spark, "mixing")
        docs.select(row.alias("row"), F.col(source).cast("string").alias("_name"), key.alias("_id"), size.alias("_size")).write.parquet(path)
        docs = spark.read.parquet(path)
        self.text, self.block_words, self.columns = text, block_words, keep
        sizes = {r[0]: r[1] for r in docs.groupBy("_name").agg(F.sum("_size")).collect()}
        self.sources = plan_sources(sizes, weights, most_passes, block_words)
        self.docs = _packed(docs.withColumnRenamed("_name", "_origin"), self.sources, "_origin", [F.col("_id")], seed)
        draws = spark.createDataFrame(draw_shards(self.sources, seed), "shard int, _source int, first long, n long")
        turns = spark.createDataFrame(_permutations(self.sources, most_passes, seed), "_source int, pass long, blocks long, factor long, shift long")
        counts = spark.createDataFrame([(s.number, s.blocks) for s in self.sources], "_source int, n_blocks long")
        number = draws.join(F.broadcast(counts), "_source").repartition("shard", "_source").select(
            "shard", "_source", "n_blocks", F.explode(F.sequence("first", F.col("first") + F.col("n") - 1)).alias("k"))
        number = number.withColumn("pass", F.floor(F.col("k") / F.col("n_blocks")))
        #: One row per slot: shard, source and block.
        self.slots = number.join(F.broadcast(turns), ["_source", "pass"]).select(
            "shard", "_source", F.expr("pmod(factor * (k % blocks) + shift, blocks)").alias("block"))

    def _blocks(self) -> DataFrame:
        """One row per document and block, with the words of the document that lie in the block."""
        n, end = self.block_words, F.col("_start") + F.col("_size")
        rows = self.docs.where("_size > 0").withColumn(
            "block", F.explode(F.sequence(F.floor(F.col("_start") / n), F.floor((end - 1) / n))))
        return rows.withColumns({"_from": F.greatest("_start", F.col("block") * n) - F.col("_start"),
                                 "_to": F.least(end, (F.col("block") + 1) * n) - F.col("_start")})

    def documents(self) -> DataFrame:
        """Every document with ``size``, its source's ``source_size`` and ``target``, and ``taken``, the
        words that the mix takes from it, repeats counted."""
        times = self.slots.groupBy("_source", "block").agg(F.count("*").alias("times"))
        parts = self._blocks().select("_source", "_start", "block", (F.col("_to") - F.col("_from")).alias("n"))
        taken = parts.join(times, ["_source", "block"]).groupBy("_source", "_start").agg(F.sum(F.col("n") * F.col("times")).alias("_taken"))
        about = self.spark.createDataFrame([(s.number, s.size, s.target) for s in self.sources], "_source int, source_size long, target double")
        return self.docs.join(taken, ["_source", "_start"], "left").join(F.broadcast(about), "_source").select(
            "row.*", F.col("_size").alias("size"), "source_size", "target",
            F.when(F.col("_size") > 0, F.coalesce("_taken", F.lit(0))).otherwise(0).cast("long").alias("taken"))

    def parts(self, n_chars: str | None = None) -> DataFrame:
        """The mixed corpus with the columns kept: one row for each slot and each document in its block,
        with the document's words in that block as text. A document inside one block keeps its exact
        text. ``n_chars`` names a column for the length of the text, if there is one."""
        n, text, first = self.block_words, F.col("row")[self.text], F.pmod("_start", F.lit(self.block_words)).cast("int")
        words = F.regexp_extract_all(text, F.lit(r"[\x20\x09-\x0D]*" + WORD_PATTERN), F.lit(0))
        # the text is cut once for all of its blocks, and the rows of the blocks don't carry it along
        cuts = F.sequence(F.lit(0), F.floor((first + F.col("_size") - 1) / n).cast("int"))
        piece = lambda w, k: F.array_join(F.slice(w, F.greatest(k * n - first, F.lit(0)) + 1, F.when(k == 0, n - first).otherwise(n)), "")
        texts = F.when(first + F.col("_size") <= n, F.array(text)).otherwise(
            F.transform(F.array(words), lambda w: F.transform(cuts, lambda k: piece(w, k)))[0])
        others = [c for c in self.columns if c != self.text]
        rows = self.docs.where("_size > 0").select(
            "_source", F.floor(F.col("_start") / n).alias("_first"), F.struct(F.lit(0), *[F.col("row")[c].alias(c) for c in others]).alias("row"),
            F.posexplode(texts).alias("_k", "_text"))
        rows = rows.withColumn("block", F.col("_first") + F.col("_k"))
        out = rows.join(self.slots, ["_source", "block"]).select(
            *[F.col("_text").alias(c) if c == self.text else F.col("row")[c].alias(c) for c in self.columns])
        if n_chars in out.columns:
            out = out.withColumn(n_chars, F.length(self.text).cast(out.schema[n_chars].dataType))
        return out
