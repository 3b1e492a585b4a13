"""Format conversations of typed content parts as training text.

A turn's content is an ordered array of parts: text, images, audio and documents. Text is escaped,
so that it can't hold a control string of the template; each other part leaves a placeholder where it
stood, and its reference and the number of tokens it expands to are kept beside the text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART = "struct<kind:string,text:string,ref:string,size:long>"

#: Tokens of an attachment: its size in pixels, milliseconds or pages, divided by these, rounded up.
SIZE_PER_TOKEN = {"image": 28 * 28, "audio": 40, "document": 1 / 256}

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: This template's control strings and those that other chat templates use, with any backslashes in them.
CONTROL = r"([<\[])(\\*)(\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    """Put a backslash after the first character of every control string; one more if it has some."""
    return F.regexp_replace(text, CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Undo ``escape`` exactly."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)(\||/?s>|/?INST\])", "$1$2$3")


def text_parts(text: Column) -> Column:
    """The content of a turn that is only text."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), F.lit(None).cast("string").alias("ref"),
                            F.lit(None).cast("long").alias("size")))


def _visit(parts: Column) -> Column:
    """What the parts leave in the text. A part of an unknown or null kind counts as text.

    Neighbouring texts are joined before they are escaped, as a control string may begin in one and end in the next.
    """
    state = lambda done, said: F.struct(done.alias("done"), said.alias("said"))

    def visit(so_far: Column, part: Column) -> Column:
        placeholder = F.concat(so_far["done"], escape(so_far["said"]), F.lit("<|"), part["kind"], F.lit("|>"))
        return F.when(part["kind"].isin(*SIZE_PER_TOKEN), state(placeholder, F.lit(""))).otherwise(
            state(so_far["done"], F.concat(so_far["said"], F.coalesce(part["text"], F.lit("")))))

    return F.aggregate(parts, state(F.lit(""), F.lit("")), visit, lambda end: F.concat(end["done"], escape(end["said"])))


def _attachment(part: Column) -> Column:
    per = F.coalesce(*[F.when(part["kind"] == k, F.lit(float(v))) for k, v in SIZE_PER_TOKEN.items()])
    return F.struct(part["kind"].alias("kind"), part["ref"].alias("ref"),
                    F.coalesce(F.ceil(part["size"] / per), F.lit(0)).cast("long").alias("n_tokens"))


def format_conversations(turns: DataFrame, parts: str = "parts", trained_role: str = "assistant") -> DataFrame:
    """One row per ``conv_id`` from rows of ``conv_id, turn, role`` and ``parts`` (an array of ``PART``).

    Returns ``conv_id``, ``segments`` (text and whether the loss covers it; joined, they are the
    formatted text) and ``attachments`` in the order of their placeholders, each with kind, reference
    and expanded token count.

    Rows are ordered by turn, null turns first, and ties by role and text; repeated rows stay. A null
    role, text or array of parts is empty. Rows with a null ``conv_id`` form one conversation. A
    conversation becomes one row, so it must fit in a task; other columns are dropped.
    """
    content = F.coalesce(F.col(parts), F.array().cast(f"array<{PART}>"))
    turn = F.struct(
        F.col("turn"), F.coalesce("role", F.lit("")).alias("role"),
        _visit(content).alias("text"),
        F.transform(F.filter(content, lambda p: p["kind"].isin(*SIZE_PER_TOKEN)), _attachment).alias("attachments"))
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    in_order = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return in_order.select(
        "conv_id",
        F.flatten(F.transform("turns", lambda t: F.array(
            segment(F.concat(F.lit(TURN), escape(t["role"]), F.lit(TEXT)), F.lit(False)),
            segment(t["text"], t["role"] == trained_role),
            segment(F.lit(END), F.lit(False))))).alias("segments"),
        F.flatten(F.col("turns.attachments")).alias("attachments"))


def formatted(segments: Column) -> Column:
    """The whole text of a conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def trained_text(segments: Column) -> Column:
    """The original text under the loss mask."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def read_turns(text: Column) -> Column:
    """Role and text of each turn, read back from a formatted conversation."""
    turns = F.split(text, r"<\|end\|>")
    turns = F.slice(turns, 1, F.size(turns) - 1)
    fields = F.transform(turns, lambda t: F.split(F.substring(t, len(TURN) + 1, 2**31 - 1), r"<\|text\|>"))
    return F.transform(fields, lambda f: F.struct(unescape(f[0]).alias("role"), unescape(f[1]).alias("text")))
