"""Format conversations as training texts that fit a token budget.

Running sums of turn tokens cut a conversation into windows at turn borders.
Every window starts with the conversation's system turn and a few turns of history,
which carry no loss there; each assistant turn is a target in exactly one window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

OPEN, CLOSE = "<s>[INST] ", " [/INST]</s>"
#: A control string, or one that was escaped before: the backslashes behind its first character tell how often.
CONTROL = r"([<\[])(\\*)(/?(?:s>|INST\]))"
ESCAPED = r"([<\[])\\(\\*)(/?(?:s>|INST\]))"

MARKER_TOKENS = 8
#: Turns summed up together, so that a very long conversation is spread over tasks.
TURNS_PER_PART = 256


def escape(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def count_tokens(text: Column) -> Column:
    """Words and single other signs, an estimate that needs no vocabulary."""
    return F.regexp_count(text, F.lit(r"(?U)\w+|[^\w\s]")).cast("long")


def placed_turns(turns: DataFrame) -> DataFrame:
    """Turns with ``pos`` (1, 2, ... in the conversation), ``tokens`` and ``before`` (tokens of all earlier turns)."""
    rows = turns.select(
        F.col("conv_id"),
        F.col("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(F.floor(F.col("turn") / TURNS_PER_PART), F.lit(-(2**62))).alias("part"),
    ).withColumn("tokens", count_tokens(F.col("text")) + MARKER_TOKENS)
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("conv_id", "part").agg(F.count(F.lit(1)).alias("n"), F.sum("tokens").alias("t"))
    parts = parts.select(
        F.col("conv_id").alias("c"),
        F.col("part").alias("p"),
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("pos0"),
        F.coalesce(F.sum("t").over(earlier), F.lit(0)).alias("before0"),
    )
    order = Window.partitionBy("conv_id", "part").orderBy("turn", "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("pos", F.row_number().over(order)).withColumn("after", F.sum("tokens").over(so_far))
    return rows.join(parts, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("part") == F.col("p"))).select(
        "conv_id",
        "role",
        "text",
        "tokens",
        (F.col("pos0") + F.col("pos")).alias("pos"),
        (F.col("before0") + F.col("after") - F.col("tokens")).alias("before"),
    )


def chat_windows(turns: DataFrame, budget: int = 1024, history_turns: int = 2, history_tokens: int = 256) -> DataFrame:
    """Training texts of all conversations (columns ``conv_id, turn, role, text``; further ones are ignored).

    Returns per window: ``conv_id``, ``window`` (increasing along the conversation), ``text``,
    ``repeated`` (how many turns at its start stand in earlier windows too) and ``loss``, the spans
    (``start`` from 0, ``length``, in code points) of the assistant texts to learn. A window holds at most ``budget``
    tokens, except that turns are never cut: a longer turn, or one behind a long system turn, gets a window of its own.
    Turns go by number, then role and text; a null number comes first, repeated rows stay, and null roles
    and texts are empty. Rows with a null ``conv_id`` form one conversation.
    """
    rows = placed_turns(turns)
    system = (
        rows.where(F.col("role") == "system")
        .groupBy(F.col("conv_id").alias("c"))
        .agg(F.min(F.struct("pos", "tokens", "text")).alias("system"))
    )
    rows = rows.join(system.select("c", "system.pos", "system.tokens").toDF("c", "sys_pos", "sys_tokens"), F.col("conv_id").eqNullSafe(F.col("c")), "left").drop("c")
    room = F.greatest(F.lit(budget - history_tokens) - F.coalesce("sys_tokens", F.lit(0)), F.lit(budget // 4))
    block = F.floor(F.col("before") / room)
    crosses = F.floor((F.col("before") + F.col("tokens") - 1) / room) > block
    rows = rows.withColumn("window", 2 * block + crosses.cast("long"))

    starts = rows.groupBy("conv_id", "window", "sys_pos").agg(F.min("pos").alias("pos0"), F.min("before").alias("before0"))
    back = starts.select(
        F.col("conv_id").alias("c"), F.col("window").alias("w"), "pos0", "before0",
        F.explode(F.sequence(F.lit(1), F.lit(history_turns))).alias("back"),
    )
    history = rows.join(back, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("pos") == F.col("pos0") - F.col("back"))).where(
        (F.col("before0") - F.col("before") <= history_tokens) & ~F.col("pos").eqNullSafe(F.col("sys_pos"))
    )
    kept = starts.where(F.col("sys_pos") < F.col("pos0")).join(system, F.col("conv_id").eqNullSafe(F.col("c")))
    parts = (
        rows.select("conv_id", "window", "pos", "role", "text", F.lit(False).alias("again"))
        .unionAll(history.select("conv_id", "w", "pos", "role", "text", F.lit(True)))
        .unionAll(kept.select("conv_id", "window", F.lit(0), F.lit("system"), "system.text", F.lit(True)))
    )
    head = F.concat(F.lit(OPEN), F.url_encode("role"), F.lit("\n"))
    body = escape(F.col("text"))
    piece = F.struct(
        "pos",
        F.concat(head, body, F.lit(CLOSE)).alias("piece"),
        F.length(head).alias("start"),
        F.length(body).alias("length"),
        (~F.col("again") & (F.col("role") == "assistant")).alias("target"),
    )
    gathered = parts.groupBy("conv_id", "window").agg(
        F.array_sort(F.collect_list(piece)).alias("pieces"), F.sum(F.col("again").cast("long")).alias("repeated")
    )
    none = F.array().cast("array<struct<start:int,length:int>>")

    def walk(state: Column, p: Column) -> Column:
        span = F.struct((state["at"] + p["start"]).alias("start"), p["length"].alias("length"))
        spans = F.when(p["target"], F.array_append(state["loss"], span)).otherwise(state["loss"])
        return F.struct((state["at"] + F.length(p["piece"])).alias("at"), spans.alias("loss"))

    return gathered.select(
        "conv_id",
        "window",
        F.array_join(F.transform("pieces", lambda p: p["piece"]), "").alias("text"),
        "repeated",
        F.aggregate("pieces", F.struct(F.lit(0).alias("at"), none.alias("loss")), walk)["loss"].alias("loss"),
    )


def read_turns(text: Column, repeated: Column) -> Column:
    """The turns of a formatted text that are new in it: an array of ``role`` and ``text``."""
    pieces = F.filter(F.split(text, r"(?<= \[/INST\]</s>)"), lambda p: p != "")
    new = F.filter(pieces, lambda p, at: at >= repeated)
    role = lambda p: F.regexp_extract(p, r"^<s>\[INST\] ([^\n]*)\n", 1)
    start = lambda p: F.length(role(p)) + len(OPEN) + 2
    body = lambda p: F.substring(p, start(p), F.length(p) - start(p) + 1 - len(CLOSE))
    return F.transform(new, lambda p: F.struct(F.url_decode(role(p)).alias("role"), unescape(body(p)).alias("text")))


def window_digests(turns: DataFrame) -> DataFrame:
    """Per conversation, what its formatted windows hold when they are read back.

    ``turns_sha256`` covers role, line end, text and line end of each turn once;
    ``loss_sha256`` the texts under the loss spans. Both need a conversation's
    whole text as one value.
    """
    windows = chat_windows(turns)
    new = windows.withColumn("turns", read_turns(F.col("text"), F.col("repeated")))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learnt = F.array_join(
        F.transform("loss", lambda s: unescape(F.substring(F.col("text"), s["start"] + 1, s["length"]))), ""
    )
    parts = new.select("conv_id", F.struct("window", said.alias("said"), learnt.alias("learnt")).alias("w"), F.size("turns").alias("n"), F.length("text").alias("chars"))
    whole = parts.groupBy("conv_id").agg(
        F.array_sort(F.collect_list("w")).alias("w"), F.sum("n").alias("n_turns"), F.sum("chars").alias("formatted_chars")
    )
    joined = lambda field: F.array_join(F.transform("w", lambda w: w[field]), "")
    return whole.select(
        "conv_id",
        F.col("n_turns").cast("long").alias("n_turns"),
        F.sha2(joined("said"), 256).alias("turns_sha256"),
        F.length(joined("learnt")).cast("long").alias("loss_chars"),
        F.sha2(joined("learnt"), 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long").alias("formatted_chars"),
    )
