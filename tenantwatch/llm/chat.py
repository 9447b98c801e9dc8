"""Dialogues rendered once per participant, with that participant as the assistant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def _harmless(text: Column) -> Column:
    """``text`` in which no mark can open or close a turn."""
    return F.replace(text, F.lit("<|im_"), F.lit("< |im_"))


def rotate_perspectives(turns: DataFrame, narrator: str = "system") -> DataFrame:
    """One row per dialogue and speaker: conv_id, assistant, n_turns, text, loss_spans.

    ``turns`` has conv_id, turn, role (the speaker) and text. In each row's
    text its speaker is the assistant; the others are users with their names.
    The ``narrator`` keeps a role of its own and is never the assistant.
    ``loss_spans`` are the character ranges of the assistant's words, each
    with its end mark: all other text is masked in training.

    Exact repeats of a row count once. Turns with equal numbers are ordered by
    speaker and text; a null turn comes first, a null speaker is ``unknown``
    and a null text is empty. A dialogue in which only the narrator speaks
    gives no row. Marks inside a name or text are broken up by a space, and line
    breaks in a name are spaces.
    """
    speaker = F.translate(_harmless(F.coalesce("role", F.lit("unknown"))), "\r\n", "  ")
    said = turns.select("conv_id", "turn", speaker.alias("speaker"), _harmless(F.coalesce("text", F.lit(""))).alias("text")).distinct()

    def head(speaker: Column, own: Column) -> Column:
        name = F.when(own, "assistant").when(speaker == narrator, narrator).otherwise(F.concat(F.lit("user name="), speaker))
        return F.concat(F.lit(OPEN), name, F.lit("\n"))

    # Where a turn begins if its speaker is the assistant: a running length of the
    # dialogue as others see it, and the difference of the speaker's own earlier heads.
    order = ["turn", "speaker", "text"]
    before = Window.partitionBy("conv_id").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    others, own = (F.length(head(F.col("speaker"), F.lit(is_own))) for is_own in (False, True))
    body = F.length("text") + len(CLOSE)
    nth = F.row_number().over(Window.partitionBy("conv_id", "speaker").orderBy(*order)) - 1
    placed = said.withColumn("start", F.coalesce(F.sum(others + body + 1).over(before), F.lit(0)) + nth * (own - others) + own)
    span = F.struct(F.col("start").cast("int").alias("start"), (F.col("start") + body).cast("int").alias("end"))
    spans = placed.where(F.col("speaker") != narrator).groupBy("conv_id", F.col("speaker").alias("assistant")).agg(F.sort_array(F.collect_list(span)).alias("loss_spans"))
    dialogues = said.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(*order))).alias("said"))

    def shown(m: Column) -> Column:
        return F.concat(head(m["speaker"], m["speaker"] == F.col("assistant")), m["text"], F.lit(f"{CLOSE}\n"))

    text = F.array_join(F.transform("said", shown), "").alias("text")
    return dialogues.join(spans, "conv_id").select("conv_id", "assistant", F.size("said").alias("n_turns"), text, "loss_spans")
