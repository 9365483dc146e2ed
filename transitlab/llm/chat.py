"""Chat transcripts for training, one from the perspective of every participant.

Each participant of a dialogue in turn becomes the assistant; the others speak as named users.
Only the assistant's own messages are trained on, and the mask says where they stand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlab.llm.tables import quoted, written

START, STOP = "<|im_start|>", "<|im_end|>"


def rotate_perspectives(
    turns: DataFrame,
    conversation_col: str = "conv_id",
    turn_col: str = "turn",
    speaker_col: str = "role",
    text_col: str = "text",
    narrator: str | None = "system",
    turns_per_part: int = 256,
) -> DataFrame:
    """Every dialogue rendered once for each of its participants.

    Returns ``conversation``, ``assistant`` (whose perspective it is), ``part``, ``text`` (the
    rendered dialogue), ``mask`` (``start`` and ``stop`` of the assistant's messages in code
    points, their end marks included) and ``messages`` (role, name, content, trained).

    The ``narrator`` sets the scene: it keeps the role of system in every rendering and has none of
    its own. Dialogues are cut into parts of ``turns_per_part`` messages, so that one of any length
    is never gathered whole. Every part is rendered for each participant of the whole dialogue, and the
    narrator's first message opens each later part again. Turns are ordered by number, those
    without one first, and equal numbers by speaker and text. A null speaker is the participant
    "unknown", a null text an empty message; repeated rows are repeated messages. Dialogues that
    only the narrator speaks in give no row. Marks within a message are broken up by a space, so that no text can
    pose as another speaker. Other columns are ignored.
    """
    number = F.col(quoted(turn_col)).cast("bigint")
    speaker = F.coalesce(F.col(quoted(speaker_col)).cast("string"), F.lit("unknown"))
    content = F.coalesce(F.col(quoted(text_col)).cast("string"), F.lit(""))
    messages = turns.select(
        F.col(quoted(conversation_col)).alias("conversation"), number.alias("turn"), speaker.alias("speaker"), _plain(content).alias("content")
    )
    whole, cut = _cut(messages, turns_per_part)
    message = F.struct("turn", "speaker", "content")
    parts = whole.unionByName(cut).groupBy("conversation", "part").agg(F.sort_array(F.collect_list(message)).alias("turns"))
    cast = F.array_sort(F.array_distinct(F.col("turns.speaker")))
    if narrator is not None:
        cast = F.array_remove(cast, narrator)
    # of dialogues in several parts: each participant, with the message that sets the scene
    told = F.col("speaker").eqNullSafe(F.lit(narrator))
    voices = cut.where(~told).select(F.col("conversation").alias("_of"), F.col("speaker").alias("_voice")).distinct()
    scenes = cut.where(told).groupBy(F.col("conversation").alias("_told")).agg(F.min(F.struct("part", message.alias("message"))).alias("_scene"))
    voices = voices.join(scenes, F.col("_of").eqNullSafe(F.col("_told")), "left").drop("_told")
    parts = parts.join(voices, F.col("conversation").eqNullSafe(F.col("_of")) & F.col("_voice").isNotNull(), "left")
    opened = F.when(F.col("_scene.part") < F.col("part"), F.concat(F.array("_scene.message"), "turns")).otherwise(F.col("turns"))
    cast = F.when(F.col("_voice").isNotNull(), F.array("_voice")).otherwise(cast)
    views = parts.select("conversation", "part", opened.alias("turns"), F.explode(cast).alias("assistant"))
    views = views.withColumn("messages", F.transform("turns", lambda t: _message(t, narrator)))
    views = views.withColumn("_rendered", F.transform("messages", _render))
    ends = F.expr(
        """aggregate(_rendered, named_struct('at', 0L, 'ends', cast(array() AS array<bigint>)),
            (a, r) -> named_struct('at', a.at + char_length(r), 'ends', array_append(a.ends, a.at + char_length(r))), a -> a.ends)"""
    )
    views = views.withColumn("_ends", ends)
    own = F.expr(
        f"""transform(filter(sequence(0, size(messages) - 1), i -> messages[i].trained),
            i -> struct(_ends[i] - 1 - char_length(messages[i].content) - {len(STOP)} AS start, _ends[i] - 1 AS stop))"""
    )
    return views.select("conversation", "assistant", "part", F.array_join("_rendered", "").alias("text"), own.alias("mask"), "messages")


def _cut(messages: DataFrame, turns_per_part: int) -> tuple[DataFrame, DataFrame]:
    """The messages with their ``part``: of dialogues in one part, and of those in several.

    A message's place among all messages of long dialogues is its place in its partition of their
    sorted table, after the rows of the partitions before; no dialogue is ever in one task.
    """
    several = messages.groupBy(F.col("conversation").alias("_long")).agg(F.count("*").alias("n")).where(F.col("n") > turns_per_part)
    several = written(several.select("_long"), "long-dialogues")
    same = F.col("conversation").eqNullSafe(F.col("_long"))
    whole = messages.join(several, same, "left_anti").withColumn("part", F.lit(0).cast("bigint"))

    # the last key deals out messages that are equal in all others
    order = ["conversation", "turn", "speaker", "content", "_row"]
    long = messages.join(several, same, "left_semi").withColumn("_row", F.monotonically_increasing_id())
    long = long.repartitionByRange(*order).sortWithinPartitions(*order).drop("_row")
    long = written(long.withColumn("_id", F.monotonically_increasing_id()), "sorted-dialogues")
    # the id has the partition above 33 bits and the row in it below
    partition = F.shiftright("_id", 33)
    before = Window.orderBy("_partition").rowsBetween(Window.unboundedPreceding, -1)
    offsets = long.groupBy(partition.alias("_partition")).agg(F.count("*").alias("n"))
    offsets = offsets.select("_partition", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_offset"))
    place = F.col("_offset") + F.col("_id").bitwiseAND(F.lit(2**33 - 1))
    long = long.join(F.broadcast(offsets), partition == F.col("_partition")).withColumn("_place", place)
    starts = written(long.groupBy(F.col("conversation").alias("_long")).agg(F.min("_place").alias("_start")), "dialogue-starts")
    part = F.floor((F.col("_place") - F.col("_start")) / turns_per_part).cast("bigint")
    return whole, long.join(starts, same).select(*messages.columns, part.alias("part"))


def _plain(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit(START), F.lit("<| im_start|>")), F.lit(STOP), F.lit("<| im_end|>"))


def _message(turn: Column, narrator: str | None) -> Column:
    own = turn["speaker"] == F.col("assistant")
    told = turn["speaker"].eqNullSafe(F.lit(narrator))
    return F.struct(
        F.when(told, "system").when(own, "assistant").otherwise("user").alias("role"),
        F.when(~told & ~own, turn["speaker"]).alias("name"),
        turn["content"].alias("content"),
        own.alias("trained"),
    )


def _render(message: Column) -> Column:
    name = F.when(message["name"].isNotNull(), F.concat(F.lit(" name="), F.regexp_replace(message["name"], r"\s+", "_"))).otherwise("")
    return F.concat(F.lit(START), message["role"], name, F.lit("\n"), message["content"], F.lit(STOP + "\n"))
