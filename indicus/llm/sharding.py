"""Uniform shuffle of rows into shards of exact sizes.

Rows are first dealt into buckets by hash. A communication matrix says how many rows each bucket
sends to each shard; it is drawn from the multivariate hypergeometric distribution, as it comes out
when all rows are shuffled at random. Then each bucket is permuted and cut by its row of the matrix,
and each shard is permuted once more. Only the matrix is made outside Spark's tables.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Rows of a bucket, as long as there are no more than BUCKETS of them.
BUCKET_ROWS, BUCKETS = 1_000, 10_000
#: The generator draws from fewer rows than this.
DRAWN_FROM = 10**9


def communication_matrix(rows: list[int], shards: int, seed: int) -> list[list[int]]:
    """How many rows each bucket sends to each shard; shard sizes differ by one row at most."""
    rng, total = np.random.default_rng(seed), sum(rows)
    room = np.array([total // shards + (s < total % shards) for s in range(shards)], np.int64)
    matrix = []
    for n in rows:
        row = np.zeros(shards, np.int64)
        others, left = int(room.sum()), n
        for s, free in enumerate(room.tolist()):
            others -= free
            row[s] = _draw(rng, free, others, left)
            left -= int(row[s])
        room -= row
        matrix.append(row.tolist())
    return matrix


def _draw(rng: np.random.Generator, good: int, bad: int, n: int) -> int:
    """A hypergeometric number. From ``DRAWN_FROM`` rows on, beyond the generator's range, each row is first
    taken by chance, so that somewhat more than ``n`` are, and ``n`` of those are drawn."""
    drawn = 0
    while n and good and good + bad >= DRAWN_FROM:
        some = min(n, DRAWN_FROM // 2)
        share, a, b = (some + 5 * some**0.5 + 10) / (good + bad), 0, 0
        while not some <= a + b < DRAWN_FROM:
            a, b = int(rng.binomial(good, share)), int(rng.binomial(bad, share))
        x = int(rng.hypergeometric(a, b, some))
        drawn, good, bad, n = drawn + x, good - x, bad - some + x, n - some
    return drawn + (int(rng.hypergeometric(good, bad, n)) if n and good else 0)


def shuffle_into_shards(docs: DataFrame, shards: int, keys: list[str], seed: int = 0) -> DataFrame:
    """``docs`` with ``shard`` (from 0) and ``slot``, the row's place in its shard, without gaps from 0.

    ``keys`` name the columns that tell rows apart; they feed the random order, so that reruns agree.
    Rows equal in all of them may swap places. Nulls are values like any other. An empty table gives
    an empty result. Columns named ``shard`` or ``slot`` are replaced.
    """
    spark, columns = docs.sparkSession, [c for c in docs.columns if c not in ("shard", "slot")]
    key = [F.coalesce(F.col(f"`{k}`").cast("string"), F.lit("\0")) for k in keys]
    random = lambda k: F.xxhash64(F.lit(f"{seed}/{k}"), *key)
    n = docs.count()
    buckets = min(BUCKETS, n // BUCKET_ROWS + 1)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"), F.pmod(random(0), F.lit(buckets)).alias("bucket"),
                       random(1).alias("first_key"), random(2).alias("second_key"))
    counts = sorted((r.bucket, r["count"]) for r in rows.groupBy("bucket").count().collect())
    matrix = communication_matrix([c for _, c in counts], shards, seed)
    ends = [(b, np.cumsum(row).tolist()) for (b, _), row in zip(counts, matrix)]
    ends = spark.createDataFrame(ends, "bucket long, ends array<long>")

    place = F.row_number().over(Window.partitionBy("bucket").orderBy("first_key", "second_key"))
    sent = rows.withColumn("place", place).join(ends, "bucket").select(
        "row", "second_key", F.size(F.filter("ends", lambda e: e < F.col("place"))).alias("shard"))

    # the shard's random order is made in parts, by the leading digits of the random key
    parts = n // shards // BUCKET_ROWS + 1
    sent = sent.withColumn("part", F.pmod(F.shiftright("second_key", 20), F.lit(parts)))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sent.groupBy("shard", "part").count().select(
        "shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    inside = F.row_number().over(Window.partitionBy("shard", "part").orderBy("second_key"))
    return sent.withColumn("inside", inside).join(starts, ["shard", "part"]).select(
        *[F.col("row")[c].alias(c) for c in columns], "shard", (F.col("start") + F.col("inside") - 1).alias("slot"))
