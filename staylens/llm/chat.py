"""Conversations as training text: marked turns, budgeted windows and a loss mask.

A long conversation becomes several windows.  Prefix sums of the turns' token
counts choose where a window begins, always at a turn.  Every window starts with
the conversation's system turn and a few turns of history; those repeat text of
earlier windows and are masked, so each assistant turn is a target exactly once.

Everything is window functions and column expressions; no Python runs on the
executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
# The opening and the rest of control strings of common chat templates.  Between the two an escape
# puts one more backslash, so an escaped text holds none of them and the original can be restored.
CONTROL = r"(<|\[)(\\*)(\||/?s>|/?INST\])"
ESCAPED = r"(<|\[)\\(\\*)(\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def escape_role(role: Column) -> Column:
    """A role ends at the line break of its header, so its own line breaks are coded."""
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def chat_windows(turns: DataFrame, budget: int = 1024, history_turns: int = 2, history_tokens: int = 256) -> DataFrame:
    """Format ``turns`` (conv_id, turn, role, text) into training windows.

    Returns one row per window: ``conv_id``, ``window`` (from 0), ``formatted``,
    ``repeated`` (how many turns at its start were in earlier windows) and
    ``loss`` (character ranges ``start`` from 1 and ``length`` of the targets).

    Tokens are words and punctuation marks.  New turns fill a window until they
    pass half of what the system turn and the history leave of ``budget``, so it
    is kept unless a single turn is longer than the other half; turns are never
    cut.  Turns are ordered by turn, role and text, null turns first; null roles
    and texts are empty, repeated rows are turns of their own, and rows without
    a conversation id form one conversation.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    ordered = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    header = F.concat(F.lit(START), escape_role(F.col("role")), F.lit("\n"))
    rows = (rows.withColumn("place", F.row_number().over(ordered))
            .withColumn("system", (F.col("place") == 1) & (F.col("role") == "system"))
            .withColumn("tokens", F.regexp_count("text", F.lit(r"\w+|[^\w\s]")))
            .withColumn("body", F.concat(header, escape(F.col("text")), F.lit(END)))
            .withColumn("header", F.length(header)))
    counted = F.when(F.col("system"), 0).otherwise(F.col("tokens"))
    kept = F.first(F.when(F.col("system"), F.struct("tokens", "body"))).over(ordered)
    rows = (rows.withColumn("before", F.coalesce(F.sum(counted).over(before), F.lit(0)))
            .withColumn("kept", kept)
            .withColumn("room", F.greatest(F.lit(2), F.lit(budget - history_tokens) - F.coalesce("kept.tokens", F.lit(0))))
            .withColumn("span", F.floor(F.col("before") * 2 / F.col("room"))))
    # A turn is also history of the windows that begin at most ``history_turns`` turns and ``history_tokens`` later.
    later = [F.when((F.lead("span", k).over(ordered) > F.col("span"))
                    & (F.lead("before", k).over(ordered) - F.col("before") <= history_tokens)
                    & (F.lead("span", k - 1).over(ordered) < F.lead("span", k).over(ordered)),
                    F.lead("span", k).over(ordered)) for k in range(1, history_turns + 1)]
    follows = F.when(F.col("system"), F.array().cast("array<bigint>")).otherwise(F.array_compact(F.array(*later)))
    opens = F.coalesce(F.lag("span").over(ordered) < F.col("span"), F.lit(False)) & F.col("kept").isNotNull()
    own = F.struct(F.col("span").alias("span"), F.col("place").alias("place"), F.lit(True).alias("new"),
                   F.col("body").alias("body"))
    again = F.transform(follows, lambda s: F.struct(s.alias("span"), F.col("place").alias("place"),
                                                    F.lit(False).alias("new"), F.col("body").alias("body")))
    system = F.when(opens, F.array(F.struct(F.col("span").alias("span"), F.lit(0).alias("place"), F.lit(False).alias("new"),
                                            F.col("kept.body").alias("body")))).otherwise(F.array().cast(
                                                "array<struct<span:bigint,place:int,new:boolean,body:string>>"))
    target = F.when(F.col("role") == "assistant", F.length("body") - F.col("header") - len(END))
    pieces = (rows.select("conv_id", "header", target.alias("target"), F.concat(F.array(own), again, system).alias("pieces"))
              .select("conv_id", "header", "target", F.inline("pieces")))
    inside = Window.partitionBy("conv_id", "span").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.withColumn("offset", F.coalesce(F.sum(F.length("body")).over(inside), F.lit(0)))
    loss = F.when(F.col("new") & F.col("target").isNotNull(),
                  F.struct((F.col("offset") + F.col("header") + 1).alias("start"), F.col("target").alias("length")))
    parts = pieces.groupBy("conv_id", "span").agg(
        F.sort_array(F.collect_list(F.struct("place", "body"))).alias("parts"),
        F.sort_array(F.collect_list(loss)).alias("loss"), F.count_if(~F.col("new")).alias("repeated"))
    numbers = Window.partitionBy("conv_id").orderBy("span")
    return parts.select("conv_id", (F.row_number().over(numbers) - 1).alias("window"),
                        F.array_join("parts.body", "").alias("formatted"), "repeated", "loss")


def read_turns(formatted: Column, repeated: Column) -> Column:
    """The turns (role, text) of a formatted window, without those repeated from earlier ones."""
    marked = F.split(formatted, r"<\|im_start\|>", -1)
    fresh = F.slice(marked, repeated + 2, F.greatest(F.size(marked) - 1 - repeated, F.lit(0)))
    return F.transform(fresh, lambda t: F.struct(
        unescape_role(F.substring_index(t, "\n", 1)).alias("role"),
        unescape(F.substring(t, F.instr(t, "\n") + 1, F.length(t) - F.instr(t, "\n") - len(END))).alias("text")))


def read_targets(formatted: Column, loss: Column) -> Column:
    """The original texts under the loss mask of a formatted window."""
    return F.transform(loss, lambda s: unescape(F.substring(formatted, s["start"], s["length"])))


def conversation_digests(turns: DataFrame, **settings) -> DataFrame:
    """Format conversations and describe, per conversation, what can be read back from the result."""
    windows = chat_windows(turns, **settings).select(
        "conv_id", "window", F.length("formatted").alias("chars"), read_turns(F.col("formatted"), F.col("repeated")).alias("turns"),
        read_targets(F.col("formatted"), F.col("loss")).alias("targets"))
    windows = windows.select(
        "conv_id", "window", "chars", F.size("turns").alias("n"), F.array_join("targets", "").alias("targets"),
        F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "").alias("turns"))
    whole = windows.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("window", "turns", "targets"))).alias("w"),
                                           F.sum("n").alias("n_turns"), F.sum("chars").alias("formatted_chars"))
    targets = F.array_join("w.targets", "")
    return whole.select("conv_id", "n_turns", F.sha2(F.array_join("w.turns", ""), 256).alias("turns_sha256"),
                        F.length(targets).cast("long").alias("loss_chars"), F.sha2(targets, 256).alias("loss_sha256"),
                        "formatted_chars")
