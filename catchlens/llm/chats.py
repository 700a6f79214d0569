"""Renders logged conversations for training, each once and in full.

Chat services often log a conversation anew after every turn, so most logs are
the beginning of a longer one. A rolling hash over the turns gives every
beginning of every conversation a name; a conversation whose whole is named
like the beginning of another is dropped before anything is rendered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catchlens.llm.storage import stored

TURN_START, TURN_END = "<|", "<|end|>"


def rendered(conversations: DataFrame) -> DataFrame:
    """One text for each conversation that is not the beginning of a longer one.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; other
    columns are ignored. Turns are ordered by ``turn``, then role and text; a
    repeated row counts once, and numbering may have gaps. Of equal
    conversations the smallest ``conv_id`` stays. A null role is written as
    ``unknown``, a null text as empty. Rows without ``conv_id`` belong to no
    conversation and are left out.

    Returns ``conv_id``, ``n_turns``, ``n_logs`` (equal logs it stands for,
    itself included) and ``text``.
    """
    turns = (
        conversations.where("conv_id IS NOT NULL")
        .select("conv_id", "turn", F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
        .withColumn("_said", F.xxhash64("turn", "role", "text"))
    )
    order = Window.partitionBy("conv_id").orderBy("turn", "_said")
    repeated = F.col("_said").eqNullSafe(F.lag("_said").over(order))
    turns = turns.withColumn("_repeated", repeated).where(~F.col("_repeated")).drop("_repeated")
    place = F.row_number().over(order)
    turns = turns.withColumn("_place", place)
    # Each turn is hashed with its place, so the running combination depends on the order.
    name = [F.expr("bit_xor(_at)"), F.expr("bit_xor(_also_at)")]
    turns = turns.withColumn("_at", F.xxhash64("_place", "role", "text")).withColumn("_also_at", F.xxhash64("text", "_place", "role"))
    begun = turns.select(
        "conv_id",
        F.col("_place").alias("n_turns"),
        name[0].over(order).alias("name"),
        name[1].over(order).alias("also"),
        F.lead("_place").over(order).isNull().alias("whole"),
    )
    begun = stored(begun, "beginnings")
    key = ["n_turns", "name", "also"]
    longest = (
        begun.where("whole")
        .groupBy(*key)
        .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_logs"))
        .join(begun.where("NOT whole").select(key).distinct(), key, "left_anti")
        .select("conv_id", "n_turns", "n_logs")
    )
    line = F.concat(F.lit(TURN_START), F.col("role"), F.lit("|>\n"), F.col("text"), F.lit(TURN_END))
    said = turns.join(longest.select("conv_id"), "conv_id", "left_semi").select("conv_id", F.struct("_place", line.alias("line")).alias("said"))
    texts = said.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    return longest.join(texts, "conv_id").select("conv_id", "n_turns", "n_logs", F.array_join("said.line", "\n").alias("text"))


def chat_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The maximal conversations of a source folder as training texts."""
    return rendered(spark.read.parquet(f"{source_dir}/conversations.parquet"))
