"""Chat training data from every participant's point of view.

A dialogue between several people holds as many lessons as it has speakers.  For
each of them it is rendered once with that speaker as the assistant, the others
as named users, and a mask that trains on the assistant's turns only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SHARED = "system"  # speaks to everybody and never takes the assistant's place
UNKNOWN = "unknown"


def rotate_perspectives(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", speaker_col: str = "role",
                        text_col: str = "text") -> DataFrame:
    """Each turn of each dialogue, rendered once for every participant of it.

    Returns ``conv_id``, ``perspective`` (the speaker who is the assistant),
    ``turn``, ``speaker``, ``role`` (system, assistant or user), ``name`` (of a
    user, else null), ``rendered`` (the turn with its markers), ``train_from`` and
    ``train_to`` (the characters of ``rendered`` to learn, equal where masked).
    The turns of one perspective, in order of ``turn`` (null last), are one
    training dialogue; they stay rows, so a dialogue of any length is spread over
    tasks.  A null speaker is the participant ``unknown``, null text is empty,
    repeated rows are repeated turns, and a null ``conv_id`` is a dialogue too.
    """
    said = turns.select(F.col(conv_col).alias("conv_id"), F.col(turn_col).alias("turn"),
                        F.coalesce(F.col(speaker_col), F.lit(UNKNOWN)).alias("speaker"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("body"))
    people = said.where(F.col("speaker") != SHARED).select(F.col("conv_id").alias("of"),
                                                           F.col("speaker").alias("perspective")).distinct()
    own = F.col("speaker") == F.col("perspective")
    role = F.when(F.col("speaker") == SHARED, SHARED).when(own, "assistant").otherwise("user")
    head = F.concat(F.lit("<|im_start|>"), "role", F.coalesce(F.concat(F.lit(" name="), "name"), F.lit("")), F.lit("\n"))
    rotated = (said.join(people, F.col("conv_id").eqNullSafe(F.col("of")))
               .withColumn("role", role)
               .withColumn("name", F.when(F.col("role") == "user", F.col("speaker")))
               .withColumn("head", head)
               .withColumn("rendered", F.concat("head", "body", F.lit("<|im_end|>\n"))))
    end = F.length("rendered") - 1  # the end marker is learned, the line break after it isn't
    return rotated.select("conv_id", "perspective", "turn", "speaker", "role", "name", "rendered",
                          F.when(own, F.length("head")).otherwise(end).alias("train_from"), end.alias("train_to"))


def conversation_perspectives(spark: SparkSession, root: str) -> DataFrame:
    """All conversations of ``root`` from every participant's point of view."""
    return rotate_perspectives(spark.read.parquet(f"{root}/conversations.parquet"))


CONVERSATION_PERSPECTIVES_SQL = """
WITH said AS (SELECT conv_id, turn, coalesce(role, 'unknown') AS speaker, coalesce(text, '') AS body FROM conversations),
people AS (SELECT DISTINCT conv_id, speaker AS perspective FROM said WHERE speaker <> 'system'),
turns AS (
  SELECT s.conv_id, p.perspective, s.turn, s.speaker, s.body,
    CASE WHEN s.speaker = 'system' THEN 'system' WHEN s.speaker = p.perspective THEN 'assistant' ELSE 'user' END AS role,
    CASE WHEN s.speaker NOT IN ('system', p.perspective) THEN s.speaker END AS name
  FROM said s JOIN people p ON s.conv_id IS NOT DISTINCT FROM p.conv_id),
heads AS (
  SELECT *, '<|im_start|>' || role || coalesce(' name=' || name, '') || chr(10) AS head FROM turns)
SELECT conv_id, perspective, turn, speaker, role, name, head || body || '<|im_end|>' || chr(10) AS rendered,
  CAST(CASE WHEN role = 'assistant' THEN length(head) ELSE length(head) + length(body) + 10 END AS INT) AS train_from,
  CAST(length(head) + length(body) + 10 AS INT) AS train_to
FROM heads
"""
