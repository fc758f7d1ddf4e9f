"""Chat training texts: collapse cumulative snapshots of conversations, then render those that remain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Turns that one task orders at a time, and the most that one rendered part holds.
PART_TURNS = 1024


def _numbered(turns: DataFrame) -> DataFrame:
    """Add position (1, 2, ...), prefix (a digest of all turns up to this one) and n_turns.

    Turns are ordered within blocks of turn numbers; a small table of block totals gives each block what comes
    before it. So a conversation of any length is spread over many tasks.
    """
    block = F.floor(F.coalesce("turn", F.lit(0)) / PART_TURNS)
    turns = turns.withColumn("block", block)
    inside = Window.partitionBy("conv_id", "block").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    before = (Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    counts = turns.groupBy("conv_id", "block").agg(F.count("*").alias("n"))
    counts = (counts.withColumn("skip", F.coalesce(F.sum("n").over(before), F.lit(0)))
              .withColumn("n_turns", F.sum("n").over(Window.partitionBy("conv_id"))).drop("n"))
    placed = (turns.withColumn("position", F.row_number().over(inside)).join(counts, ["conv_id", "block"])
              .withColumn("position", F.col("position") + F.col("skip")).drop("skip"))
    # The digest of a prefix is the exclusive or of its turns' hashes, each taken with its position.
    # Nulls leave a hash as it was, so a mark says where they are.
    placed = placed.withColumn("mark", F.xxhash64("position", F.isnull("role"), "role", F.isnull("text"), "text"))
    marks = placed.groupBy("conv_id", "block").agg(F.bit_xor("mark").alias("all"))
    marks = marks.withColumn("carried", F.coalesce(F.bit_xor("all").over(before), F.lit(0))).drop("all")
    rolling = F.bit_xor("mark").over(Window.partitionBy("conv_id", "block").orderBy("position")
                                     .rowsBetween(Window.unboundedPreceding, 0))
    return (placed.withColumn("prefix", rolling).join(marks, ["conv_id", "block"])
            .withColumn("prefix", F.col("prefix").bitwiseXOR(F.col("carried"))).drop("carried", "mark", "block"))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """The turns of conversations that aren't the beginning of a longer one, with position and n_turns.

    Logs often store a chat again after each turn. A conversation goes if all its turns (role and text, in order)
    begin a longer conversation; of equal ones the smallest conv_id stays.

    - Rows without a conv_id belong to no conversation and go. Repeated rows count once.
    - Null roles and texts are values of their own; a null turn comes first. Other columns are dropped.
    """
    turns = turns.where("conv_id is not null").select("conv_id", "turn", "role", "text").distinct()
    turns = _numbered(turns)
    longer = turns.where("position < n_turns").select("position", "prefix").distinct()
    whole = turns.where("position = n_turns").select("conv_id", "position", "prefix")
    kept = (whole.join(longer, ["position", "prefix"], "left_anti")
            .groupBy("position", "prefix").agg(F.min("conv_id").alias("conv_id")).select("conv_id"))
    return turns.join(kept, "conv_id", "left_semi").drop("prefix")


def render_conversations(turns: DataFrame) -> DataFrame:
    """Training texts of maximal conversations: conv_id, part, n_turns and text.

    Each turn becomes ``<|role|>``, a new line, its text and ``<|end|>``. A conversation longer than
    ``PART_TURNS`` turns goes on in further parts, numbered from 0.
    """
    role = F.lower(F.coalesce(F.trim("role"), F.lit("unknown")))
    piece = F.concat(F.lit("<|"), role, F.lit("|>\n"), F.coalesce(F.trim("text"), F.lit("")), F.lit("<|end|>\n"))
    ordered = F.array_sort(F.collect_list(F.struct("position", piece.alias("piece"))))
    return (maximal_conversations(turns)
            .withColumn("part", F.floor((F.col("position") - 1) / PART_TURNS)).groupBy("conv_id", "part")
            .agg(F.max("n_turns").alias("n_turns"), F.array_join(ordered["piece"], "").alias("text")))


def conversation_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rendered training texts of ``conversations``, without snapshots of longer ones."""
    return render_conversations(spark.read.parquet(f"{data_dir}/conversations.parquet"))
