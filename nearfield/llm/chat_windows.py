"""Format conversations as training windows of a token budget.

Every turn is written as ``<s>[INST]role[/INST]text</s>``.  Control strings inside a role
or text are escaped with a backslash, so the output splits back into the original turns.

Prefix sums of the turns' tokens choose the windows: a stretch of tokens takes the turns that
begin in it.  Stretches are shorter than the room for new turns by the conversation's longest
ordinary turn, so the turn that crosses into the next one still fits; only a very long turn that
does not gets a window of its own.  So windows are cut between turns only, and none is over
budget unless a single turn is.  Every window after the first opens with the
conversation's system turn and with as much of the latest history as fits its allowance.
The loss mask covers the texts of the assistant's new turns; repeated turns are masked, so
each target counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUDGET = 2_048
HISTORY = 256
TARGET_ROLE = "assistant"
# Tokens that the template adds to a turn.
_FRAME_TOKENS = 4
_OPEN, _ROLE_END, _CLOSE = "<s>[INST]", "[/INST]", "</s>"
# The openings of <s>, </s>, [INST] and [/INST].
_CONTROL = r"([<\[])(?=/?s>|/?INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(text, r"\\", r"\\\\"), _CONTROL, r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def count_tokens(text: Column) -> Column:
    """An estimate that needs no tokenizer: up to eight letters or digits in a row count as one
    token, and so does every punctuation mark and every Han, Kana or Hangul character."""
    alone = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsHangul}"
    return F.regexp_count(text, F.lit(rf"[{alone}]|[\p{{L}}\p{{N}}&&[^{alone}]]{{1,8}}|[^\s\p{{L}}\p{{N}}]"))


def format_windows(turns: DataFrame, budget: int = BUDGET, history: int = HISTORY, conv_col: str = "conv_id",
                   turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """``<conv_col>, window, text, repeated, loss``: one row per training window.

    ``window`` numbers a conversation's windows in order.  ``repeated`` counts the turns at
    its start that earlier windows hold already.  ``loss`` lists the ``start`` (from 1) and
    ``length`` of the spans of ``text`` that the model is trained on, in characters.

    Turns follow ``turn_col``, null first; equal turns follow role and text, and repeated
    rows stay.  A null role or text is empty.  Rows without a conversation id form one
    conversation.  The system turn is repeated if it opens the conversation.
    """
    conv = Window.partitionBy("conv")
    in_order = conv.orderBy("turn", "role", "text")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    # The id is wrapped so that rows without one can be joined as well.
    base = (turns.select(F.struct(F.col(conv_col).alias("id")).alias("conv"), F.col(turn_col).alias("turn"),
                         F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"))
            .withColumn("tokens", count_tokens(F.col("text")) + count_tokens(F.col("role")) + _FRAME_TOKENS)
            .withColumn("seq", F.row_number().over(in_order))
            .withColumn("upto", F.sum("tokens").over(so_far)).withColumn("start", F.col("upto") - F.col("tokens"))
            .withColumn("system",
                        F.max(F.when((F.col("seq") == 1) & (F.col("role") == "system"), F.col("tokens")).otherwise(0))
                        .over(conv)))
    room = F.greatest(F.lit(1), F.lit(budget - history) - F.col("system"))
    # The whole conversation is one window where it fits the budget.
    ordinary = F.max(F.when(F.col("tokens") <= room / 4, F.col("tokens")).otherwise(0)).over(conv)
    stride = F.greatest(F.lit(1), room - ordinary)
    cell = F.when(F.max("upto").over(conv) <= budget, 0).otherwise(F.floor(F.col("start") / stride))
    crossing = (F.max("upto").over(conv) > budget) & (F.col("upto") > F.col("cell") * stride + room)
    new = (base.withColumn("cell", cell).withColumn("crossing", crossing.cast("int"))
           .withColumn("piece", F.concat(F.lit(_OPEN), escape(F.col("role")), F.lit(_ROLE_END), escape(F.col("text")),
                                         F.lit(_CLOSE)))
           .withColumn("before_text", F.length(F.concat(F.lit(_OPEN), escape(F.col("role")), F.lit(_ROLE_END))))
           .withColumn("target", F.col("role") == TARGET_ROLE)
           .select("conv", "cell", "crossing", "seq", "start", "tokens", "role", "piece", "before_text", "target"))

    # Windows after the first take up turns again: the system turn, and those that begin
    # less than `history` tokens before the window.  Stretches of that length make the
    # search an equi-join.
    later = new.groupBy("conv", "cell", "crossing").agg(F.min("seq").alias("first"), F.min("start")
                                                        .alias("opens")).filter("first > 1")
    stretch = F.floor(F.col("start") / F.lit(history)) if history else F.lit(0)
    recent = (new.withColumn("near", F.explode(F.array(stretch, stretch + 1))).drop("cell", "crossing")
              .join(later.withColumn("near", F.floor(F.col("opens") / F.lit(max(1, history)))), ["conv", "near"])
              .filter((F.col("seq") < F.col("first")) & (F.col("opens") - F.col("start") <= history)))
    opening = new.filter("seq = 1 and role = 'system'").drop("cell", "crossing").join(later, "conv")
    again = recent.select(*new.columns).unionByName(opening.filter(F.col("opens") - F.col("start") > history)
                                                    .select(*new.columns))

    whole = new.withColumn("again", F.lit(False)).unionByName(again.withColumn("again", F.lit(True))
                                                              .withColumn("target", F.lit(False)))
    inside = Window.partitionBy("conv", "cell", "crossing").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    placed = whole.withColumn("at", F.coalesce(F.sum(F.length("piece")).over(inside), F.lit(0))
                              + F.col("before_text") + 1)
    span = F.struct("seq", F.col("at").alias("start"), (F.length("piece") - F.col("before_text") - len(_CLOSE))
                    .alias("length"))
    windows = placed.groupBy("conv", "cell", "crossing").agg(
        F.array_sort(F.collect_list(F.struct("seq", "piece"))).alias("pieces"), F.sum(F.col("again").cast("int"))
                                                             .alias("repeated"),
        F.array_sort(F.collect_list(F.when(F.col("target"), span))).alias("loss"))
    return windows.select(
        F.col("conv.id").alias(conv_col), F.row_number().over(conv.orderBy("cell", "crossing")).alias("window"),
        F.array_join("pieces.piece", "").alias("text"), "repeated",
        F.transform("loss", lambda s: F.struct(s["start"].alias("start"), s["length"].alias("length"))).alias("loss"))


def read_turns(windows: DataFrame) -> DataFrame:
    """``windows`` with ``turns``, the ``role`` and ``text`` of each new turn read back from the
    formatted text, and ``targets``, the texts under the loss mask."""
    pieces = F.split("text", _CLOSE)
    new = F.slice(pieces, F.col("repeated") + 1, F.size(pieces) - 1 - F.col("repeated"))
    role_end = lambda p: F.instr(p, _ROLE_END)
    turn = lambda p: F.struct(unescape(p.substr(F.lit(len(_OPEN) + 1), role_end(p) - len(_OPEN) - 1)).alias("role"),
                              unescape(p.substr(role_end(p) + len(_ROLE_END), F.length(p))).alias("text"))
    return (windows.withColumn("turns", F.transform(new, turn))
            .withColumn("targets",
                        F.transform("loss", lambda s: unescape(F.col("text").substr(s["start"], s["length"])))))


def digest(windows: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """One row per conversation with its turns, loss texts and formatted size, all read back
    from its windows: ``n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars``."""
    per_window = read_turns(windows).select(
        F.col(conv_col).alias("id"), F.size("turns").cast("bigint").alias("n"), F.length("text").cast("bigint")
                                            .alias("chars"),
        F.struct("window", F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"],
                                                                                F.lit("\n"))), "").alias("turns"),
                 F.array_join("targets", "").alias("loss")).alias("part"))
    merged = per_window.groupBy("id").agg(F.sum("n").alias("n_turns"), F.sum("chars").alias("formatted_chars"),
                                          F.array_sort(F.collect_list("part")).alias("parts"))
    turns, loss = F.array_join("parts.turns", ""), F.array_join("parts.loss", "")
    return merged.select(F.col("id").alias(conv_col), "n_turns", F.sha2(turns, 256).alias("turns_sha256"),
                         F.length(loss).cast("bigint").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
                         "formatted_chars")
