"""Conversations as training texts within a token budget.

A long conversation becomes several windows. Prefix sums of the turns' tokens place each
turn in exactly one window, so windows begin and end with whole turns. Every window also
repeats the system turn and, as far as the budget allows, the turns just before it. The
loss covers assistant texts only, and never a repeated one, so each is learnt once.

Texts may hold the strings that mark turns. These are escaped, and the escaping can be
undone: a backslash stands before a letter that names the original string.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from urbangrid.llm.token_counts import encode, encoder
from urbangrid.operators.layout import materialize
from urbangrid.session import checkpoint_root

OPEN, NAMED, CLOSE = "### ", ": ", "</turn>\n"
#: What is escaped, in this order, and undone in reverse.
ESCAPES = (("\\", "\\b"), ("###", "\\h"), ("</turn>", "\\t"), (": ", "\\c"))
#: Tokens that the marks of a turn count for.
MARK_TOKENS = 8
#: Turns whose prefix sums are taken together.
BLOCK = 256


def escape(text: Column, named: bool = False) -> Column:
    """``text`` without marks; with ``named``, as a role, which ends at the first colon."""
    for plain, escaped in ESCAPES if named else ESCAPES[:-1]:
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text


def unescape(text: Column) -> Column:
    for plain, escaped in reversed(ESCAPES):
        text = F.replace(text, F.lit(escaped), F.lit(plain))
    return text


def format_conversations(turns: DataFrame, ranks: dict[bytes, int], budget: int = 1024,
                         history: int = 256) -> DataFrame:
    """``conv_id, window, text, n_repeated, loss, n_tokens``, one row per window.

    ``turns`` needs ``conv_id, turn, role, text``; other columns are ignored. ``ranks`` is
    the vocabulary that counts tokens. The first ``n_repeated`` turns of a window stand in
    an earlier one too. ``loss`` lists ``start, end`` of the texts to learn, in characters
    of ``text``. A window exceeds ``budget`` only if a single turn with the system turn
    does; no turn is cut or dropped. Up to ``history`` tokens of earlier turns are repeated.

    Null texts and roles count as empty. Turns with equal or null numbers are ordered by
    role and text, nulls first, and repeated rows stay. Rows without ``conv_id`` form one
    conversation.
    """
    checkpoint_root(turns.sparkSession)
    placed = _prefix_sums(turns, ranks)
    system = placed.where("start = 0 and role = 'system'").select(
        "conv_id", F.col("text").alias("system"), F.col("tokens").alias("system_tokens"))
    placed = _join(placed, system, "left").withColumn(
        "room", F.greatest(F.lit(budget) - F.coalesce("system_tokens", F.lit(0)), F.lit(2)))
    half = F.floor(F.col("room") / 2)
    placed = placed.withColumn("part", F.floor(F.col("start") / half)).withColumn(
        "window", 2 * F.col("part") + (F.col("tokens") > half).cast("int"))

    windows = placed.groupBy("conv_id", "part", "window").agg(
        F.min("start").alias("first"), F.first("system").alias("system"),
        F.first("system_tokens").alias("system_tokens"),
        F.least(F.lit(history), F.first(half), F.first("room") - F.sum("tokens")).alias("left"))
    turn = ["role", "text", "tokens", "start"]
    new = placed.select("conv_id", "window", *turn, F.lit(False).alias("repeated"))
    earlier = placed.where("start > 0 or role <> 'system'").select(
        "conv_id", *turn, F.explode(F.array("part", F.col("part") + 1)).alias("part"))
    repeated = _join(earlier, windows, "inner", "part").where(
        "start < first and first - start <= left").select(
        "conv_id", "window", *turn, F.lit(True))
    kept = windows.where("first > 0 and system is not null").select(
        "conv_id", "window", F.lit("system"), "system", "system_tokens", F.lit(0), F.lit(True))
    return _render(new.union(repeated).union(kept))


def _join(left: DataFrame, right: DataFrame, how: str, *keys: str) -> DataFrame:
    """Join on ``conv_id``, where nulls are equal, and ``keys``."""
    right = right.withColumnsRenamed({key: f"other_{key}" for key in ("conv_id", *keys)})
    same = F.col("conv_id").eqNullSafe(F.col("other_conv_id"))
    for key in keys:
        same &= F.col(key) == F.col(f"other_{key}")
    return left.join(right, same, how).drop("other_conv_id", *[f"other_{key}" for key in keys])


def _prefix_sums(turns: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Turns with their ``tokens`` and the tokens before them in ``start``.

    Sums are taken within blocks of turn numbers and then over the blocks, so a very long
    conversation is spread over tasks.
    """
    shared = turns.sparkSession.sparkContext.broadcast(ranks)

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        encoding, _ = encoder(shared.value)
        return texts.map(lambda x: len(encode(encoding, shared.value, x)) + MARK_TOKENS)

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    counted = materialize(turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), text.alias("text"),
        count(text).alias("tokens"), F.floor(F.col("turn") / BLOCK).alias("block")))
    before = Window.partitionBy("conv_id").orderBy("block")
    blocks = counted.groupBy("conv_id", "block").agg(F.sum("tokens").alias("sum")).select(
        "conv_id", F.coalesce("block", F.lit(-1 << 60)).alias("block"),
        (F.sum("sum").over(before) - F.col("sum")).alias("base"))
    within = Window.partitionBy("conv_id", "block").orderBy("turn", "role", "text").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    own = counted.withColumn("own", F.sum("tokens").over(within) - F.col("tokens")).withColumn(
        "block", F.coalesce("block", F.lit(-1 << 60)))
    return materialize(_join(own, blocks, "inner", "block").select(
        "conv_id", "role", "text", "tokens", (F.col("own") + F.col("base")).alias("start")))


def _render(turns: DataFrame) -> DataFrame:
    head = F.concat(F.lit(OPEN), escape(F.col("role"), named=True), F.lit(NAMED))
    marked = turns.withColumn("head", head).withColumn(
        "marked", F.concat("head", escape(F.col("text")), F.lit(CLOSE)))
    order = Window.partitionBy("conv_id", "window").orderBy("start")
    ends = marked.withColumn("end", F.sum(F.length("marked")).over(order) - len(CLOSE))
    learnt = F.when((F.col("role") == "assistant") & ~F.col("repeated"), F.struct(
        (F.col("end") + len(CLOSE) - F.length("marked") + F.length("head")).alias("start"), "end"))
    texts = F.sort_array(F.collect_list(F.struct("start", "marked")))
    return ends.withColumn("learnt", learnt).groupBy("conv_id", "window").agg(
        F.array_join(F.transform(texts, lambda x: x.marked), "").alias("text"),
        F.count_if("repeated").alias("n_repeated"),
        F.sort_array(F.collect_list("learnt")).alias("loss"), F.sum("tokens").alias("n_tokens"))


def conversation_digests(windows: DataFrame) -> DataFrame:
    """What the windows of each conversation say when read back, one row each.

    ``turns_sha256`` is the digest of role, newline, text, newline of every turn, each
    counted once, and ``loss_sha256`` that of all text under the loss mask.
    """
    turns = F.slice(F.split("text", CLOSE, -1), F.col("n_repeated").cast("int") + 1,
                    F.size(F.split("text", CLOSE, -1)) - F.col("n_repeated").cast("int") - 1)
    said = lambda x: F.concat(
        unescape(F.substring_index(F.substr(x, F.lit(len(OPEN) + 1)), NAMED, 1)), F.lit("\n"),
        unescape(F.substr(x, F.locate(NAMED, x) + len(NAMED))), F.lit("\n"))
    learnt = F.transform("loss", lambda x: unescape(
        F.substr(F.col("text"), (x.start + 1).cast("int"), (x.end - x.start).cast("int"))))
    read = windows.select(
        "conv_id", "window", F.size(turns).alias("n"), F.length("text").alias("chars"),
        F.array_join(F.transform(turns, said), "").alias("said"),
        F.array_join(learnt, "").alias("learnt"))
    ordered = F.sort_array(F.collect_list(F.struct("window", "said", "learnt")))
    joined = read.groupBy("conv_id").agg(
        F.sum("n").alias("n_turns"), ordered.alias("all"), F.sum("chars").alias("chars"))
    learnt = F.array_join("all.learnt", "")
    return joined.select(
        "conv_id", "n_turns", F.sha2(F.array_join("all.said", ""), 256).alias("turns_sha256"),
        F.length(learnt).cast("long").alias("loss_chars"),
        F.sha2(learnt, 256).alias("loss_sha256"), F.col("chars").alias("formatted_chars"))
