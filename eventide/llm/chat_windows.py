"""Conversations formatted for training, cut into windows of a token budget.

Prefix sums of the turns' tokens place every turn on one scale, and each
stretch of that scale becomes a window of whole turns. A window after the
first begins with the conversation's system turn and repeats the last turns
before it, as context. The loss mask covers the assistant's texts, each in one
window only, so nothing is learnt twice.

A turn is written `<s>[INST]role[/INST]text</s>`. Inside roles and texts such
marks get a backslash, which reading back takes away again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUDGET = 4096
HISTORY = 512
TRAINED_ROLE = "assistant"
KEPT_ROLE = "system"
# Tokens are estimated: one for four bytes of text, and these for a turn's marks.
MARK_TOKENS = 8
# Prefix sums are taken within blocks of so many turns, then over the blocks.
BLOCK_TURNS = 256
MARK = r"/?(?:s>|INST\])"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*{MARK})", r"$1\\$2")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*{MARK})", "$1$2")


def _piece(role: str, text: str) -> Column:
    return F.concat(F.lit("<s>[INST]"), role, F.lit("[/INST]"), text, F.lit("</s>"))


def _placed(chats: DataFrame) -> DataFrame:
    """Turns with `start` and `end` on their conversation's token scale, its `total`, and its system turn's size and turn."""
    turns = chats.select(
        "conv_id",
        "turn",
        *(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")),
        F.floor(F.col("turn") / BLOCK_TURNS).alias("block"),
        (F.ceil(F.coalesce(F.octet_length("text"), F.lit(0)) / 4) + MARK_TOKENS).alias("tokens"),
    )
    system = F.min(F.when(F.col("role") == KEPT_ROLE, F.struct("turn", "tokens")))
    blocks = turns.groupBy("conv_id", "block").agg(F.sum("tokens").alias("size"), system.alias("system"))
    whole = Window.partitionBy("conv_id")
    before = whole.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(
        F.col("conv_id").alias("of"),
        F.col("block").alias("nth"),
        F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"),
        F.sum("size").over(whole).alias("total"),
        F.min("system").over(whole).alias("system"),
    )
    inside = Window.partitionBy("conv_id", "block").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    placed = turns.join(offsets, turns["conv_id"].eqNullSafe(offsets["of"]) & turns["block"].eqNullSafe(offsets["nth"]))
    return placed.withColumn("end", F.col("offset") + F.sum("tokens").over(inside)).withColumn("start", F.col("end") - F.col("tokens"))


def windows(chats: DataFrame, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """Format (conv_id, turn, role, text) rows into windows of about `budget` tokens.

    Returns per window: conv_id; `window`, its first own token on the
    conversation's scale; `text`; `own_from`, where its own turns begin after
    the repeated ones; and `loss`, the (start, length) spans to learn from.
    Positions count characters from 0.

    Null roles and texts are empty, null ids form one conversation. Turns of
    one number are ordered by role and text, repeated rows are all kept. A turn
    is never cut: one that exceeds the budget has a window to itself.
    """
    # Turns that begin in one half of the room are together; one that needs more than half is alone.
    half = F.greatest(F.floor((F.lit(budget - history) - F.coalesce("system.tokens", F.lit(0))) / 2), F.lit(1))
    large = F.col("tokens") > F.col("half")
    retained = (F.col("role") == KEPT_ROLE) & F.col("turn").eqNullSafe(F.col("system.turn"))
    span = Window.partitionBy("conv_id", "stretch", "large")
    turns = (
        _placed(chats)
        .withColumn("half", half)
        .withColumns({"large": large, "stretch": F.floor(F.col("start") / F.col("half")), "retained": F.coalesce(retained, F.lit(False))})
        .withColumns({"first": F.min("start").over(span), "next": F.max("end").over(span)})
    )
    again = (F.col("next") < F.col("total")) & (F.col("next") - F.col("start") <= history) & ~F.col("retained")
    places = F.array(F.struct(F.col("first").alias("window"), F.lit(True).alias("own")), F.when(again, F.struct(F.col("next").alias("window"), F.lit(False).alias("own"))))
    turns = turns.select("conv_id", "start", "retained", "role", "text", F.inline(F.array_compact(places)))
    turns = turns.withColumns({"trained": F.col("own") & (F.col("role") == TRAINED_ROLE), "role": escaped(F.col("role")), "text": escaped(F.col("text"))})
    turns = turns.withColumn("piece", _piece("role", "text"))
    upto = Window.partitionBy("conv_id", "window").orderBy("start").rowsBetween(Window.unboundedPreceding, 0)
    turns = turns.withColumn("to", F.sum(F.length("piece")).over(upto))
    body = F.struct((F.col("to") - F.length("text") - len("</s>")).alias("start"), F.length("text").cast("bigint").alias("length"))
    formatted = turns.groupBy("conv_id", "window").agg(
        F.array_join(F.array_sort(F.collect_list(F.struct("start", "piece")))["piece"], "").alias("text"),
        F.min(F.when(F.col("own"), F.col("to") - F.length("piece"))).alias("own_from"),
        F.array_sort(F.collect_list(F.when(F.col("trained"), body))).alias("loss"),
        F.max("retained").alias("retained"),
    )
    heads = chats.where(F.col("role") == KEPT_ROLE).groupBy(F.col("conv_id").alias("of")).agg(F.min(F.struct("turn", F.coalesce("text", F.lit("")).alias("text"))).alias("system"))
    heads = heads.select("of", _piece(F.lit(KEPT_ROLE), escaped(F.col("system.text"))).alias("head"))
    joined = formatted.join(heads, formatted["conv_id"].eqNullSafe(heads["of"]), "left")
    joined = joined.withColumn("head", F.when(F.col("retained"), "").otherwise(F.coalesce("head", F.lit(""))))
    shift = F.length("head")
    return joined.select(
        "conv_id",
        "window",
        F.concat("head", "text").alias("text"),
        (F.col("own_from") + shift).alias("own_from"),
        F.transform("loss", lambda x: F.struct((x["start"] + shift).alias("start"), x["length"].alias("length"))).alias("loss"),
    )


def read_back(formatted: DataFrame) -> DataFrame:
    """Per conversation: its turns and learnt texts as windows hold them, as counts and digests.

    Each turn counts as role, line break, text, line break. A conversation is
    one row, so its whole text must fit in memory here (not in `windows`).
    """
    turns = F.slice(F.split(F.expr("substring(text, own_from + 1)"), "</s>"), 1, F.size(F.split(F.expr("substring(text, own_from + 1)"), "</s>")) - 1)
    read = lambda turn: F.concat(F.regexp_replace(F.regexp_replace(turn, r"^<s>\[INST\]", ""), r"\[/INST\]", "\n"), F.lit("\n"))
    learnt = lambda span: F.substring(F.col("text"), (span["start"] + 1).cast("int"), span["length"].cast("int"))
    parts = formatted.select(
        "conv_id",
        F.length("text").alias("chars"),
        F.size(turns).alias("turns"),
        F.struct(
            "window",
            unescaped(F.array_join(F.transform(turns, read), "")).alias("turns"),
            F.array_join(F.transform("loss", lambda span: unescaped(learnt(span))), "").alias("loss"),
        ).alias("part"),
    )
    whole = parts.groupBy("conv_id").agg(F.sum("turns").alias("n_turns"), F.sum("chars").alias("formatted_chars"), F.array_sort(F.collect_list("part")).alias("parts"))
    digest = lambda part: F.sha2(F.array_join(F.col("parts")[part], "").cast("binary"), 256)
    return whole.select(
        "conv_id",
        "n_turns",
        digest("turns").alias("turns_sha256"),
        F.length(F.array_join(F.col("parts")["loss"], "")).cast("bigint").alias("loss_chars"),
        digest("loss").alias("loss_sha256"),
        "formatted_chars",
    )
