"""Quality rules that judge a text in the cheapest order and stop at the first rejection.

A sample gives each rule's cost (time per text) and selectivity (share of texts it rejects). The
rules then run by rejections per cost, most first, so that most bad texts cost one cheap test.
"""

import time
from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indicus.llm.words import covered, utf8, window_hashes

SPACES = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
UPPER, LOWER = bytes(range(65, 91)), bytes(range(97, 123))
_INSIDE_CHARACTER = bytes(range(0x80, 0xC0))  # all but the first byte of a character


class Text:
    """Measures of one text, each made when a rule first asks for it."""

    def __init__(self, text: bytes):
        self.text = text

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.split()

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Characters in words."""
        return len(self.text.translate(None, SPACES + _INSIDE_CHARACTER))

    def count(self, characters: bytes) -> int:
        return len(self.text) - len(self.text.translate(None, characters))

    @cached_property
    def n_symbols(self) -> int:
        return self.count(SYMBOLS)

    @cached_property
    def lines(self) -> list[bytes]:
        """Lines that hold a word."""
        return [x for x in self.text.split(b"\n") if x.strip()]

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines equal to an earlier one."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words in windows of five words that are found more than once in the text."""
        windows = window_hashes(np.fromiter(map(hash, self.words), np.int64, self.n_words).view(np.uint64), 5)
        order = np.argsort(windows, kind="stable")
        same = windows[order[1:]] == windows[order[:-1]]
        if not same.any():
            return 0
        repeated = np.concatenate([order[1:][same], order[:-1][same]])
        return int(covered(repeated, 5, self.n_words).sum())


#: Each rule says whether a text must go.
RULES: dict[str, Callable[[Text], bool]] = {
    "few words": lambda t: t.n_words < 10,
    "repeated passages": lambda t: 100 * t.n_repeat_words > 20 * t.n_words,
    "repeated lines": lambda t: 10 * t.n_dup_lines > 3 * len(t.lines),
    "symbols": lambda t: 10 * t.n_symbols > 3 * t.n_words,
    # in a text of another script, a few Latin capitals say nothing
    "capitals": lambda t: t.count(UPPER) > max(2 * t.count(LOWER), t.word_chars // 2),
}
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

#: Texts that the order of the rules is estimated on.
SAMPLE_ROWS = 2000


def rule_order(docs: DataFrame, rules: dict[str, Callable[[Text], bool]] = RULES, text: str = "text",
               rows: int = SAMPLE_ROWS) -> list[str]:
    """The rules' names by rejections per cost on a random sample of about ``rows`` texts.

    A rule that rejects nothing in the sample still runs, after the others, cheapest first.
    """
    names = list(rules)

    @F.arrow_udf("array<struct<ns:double,no:double>>")
    def tried(texts: pa.Array) -> pa.Array:
        out = []
        for t in utf8(texts):
            row = []
            for name in names:
                began, no = time.perf_counter_ns(), rules[name](Text(t))
                row.append({"ns": float(time.perf_counter_ns() - began), "no": float(no)})
            out.append(row)
        return pa.array(out, pa.list_(pa.struct([("ns", pa.float64()), ("no", pa.float64())])))

    share = min(1.0, rows / max(1, docs.count()))
    tries = docs.sample(share, seed=5).select(tried(F.col(text)).alias("t"))
    cost = tries.select(F.posexplode("t")).groupBy("pos").agg(F.avg("col.ns").alias("ns"), F.avg("col.no").alias("no")).collect()
    by_rule = {names[r.pos]: (r.no / max(r.ns, 1), -r.ns) for r in cost}
    return sorted(names, key=lambda n: by_rule.get(n, (0, 0)), reverse=True)


def judge(docs: DataFrame, rules: dict[str, Callable[[Text], bool]] = RULES, text: str = "text",
          measures: tuple[str, ...] = (), into: str = "quality") -> DataFrame:
    """``docs`` with a struct column ``into``: ``rejected_by``, the first rule that rejects the text
    (null: the text is kept), and the ``measures`` asked for.

    Whether a text is kept does not depend on the order of the rules; which of several rejecting rules
    is named does. A null text counts as empty and has no words. Every row is judged by itself.
    """
    cascade = [(n, rules[n]) for n in rule_order(docs, rules, text)]
    kind = pa.struct([("rejected_by", pa.string()), *((m, pa.int64()) for m in measures)])

    @F.arrow_udf("struct<" + ",".join(["rejected_by:string", *(f"{m}:long" for m in measures)]) + ">")
    def run(texts: pa.Array) -> pa.Array:
        out = []
        for t in map(Text, utf8(texts)):
            row = {m: getattr(t, m) for m in measures}
            row["rejected_by"] = next((name for name, rule in cascade if rule(t)), None)
            out.append(row)
        return pa.array(out, kind)

    return docs.withColumn(into, run(F.col(text)))


def keep_good(docs: DataFrame, rules: dict[str, Callable[[Text], bool]] = RULES, text: str = "text") -> DataFrame:
    """The documents that no rule rejects, with their own columns."""
    return judge(docs, rules, text, into="_quality").where("_quality.rejected_by is null").drop("_quality")
