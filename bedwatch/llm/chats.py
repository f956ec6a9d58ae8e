"""Logged conversations reduced to the longest snapshot of each, as text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

#: Opens a turn; the role goes in between.
TURN_START, TURN_MIDDLE, TURN_END = "<|im_start|>", "\n", "<|im_end|>\n"
#: What would look like such a marker inside a role or text gets a backslash
#: before its bar, or one more than it has. Taking one away restores the text.
MARKER, ESCAPED = r"<(\\*)\|im_", r"<$1\\|im_"


def _turns(conversations: DataFrame, part_turns: int) -> DataFrame:
    """Turns with their conversation, their part and two independent hashes of
    place and words. Each different turn without a ``conv_id`` is a
    conversation of its own, which comes after all others."""
    place = ["turn", "role", "text"]
    nulls = [F.isnull(c) for c in place]  # the hash skips nulls
    alone = F.isnull("conv_id")
    return (conversations.select("conv_id", *place)
            .withColumns({"part": F.floor(F.coalesce("turn", F.lit(0)) / part_turns),
                          "a": F.xxhash64(*place, *nulls),
                          "b": F.xxhash64(F.lit("second"), *place, *nulls)})
            .withColumn("conv", F.struct(
                alone.alias("alone"), "conv_id", F.when(alone, F.col("a")).otherwise(0).alias("own"))))


def maximal_conversations(conversations: DataFrame, part_turns: int = 256) -> DataFrame:
    """The conversations that are not the beginning of a longer one.

    A log that is saved after every turn holds each conversation many times.
    The hash of a prefix is the exclusive or of its turns' hashes, which rolls
    from turn to turn. Whole conversations that equal a proper prefix of
    another are removed by an anti-join; of equal ones the smallest id stays.
    Both sides hold each hash once, so a first turn that a third of all
    conversations share is one row. Long conversations are added up in parts
    of ``part_turns`` turns.

    Returns ``conv`` (a struct with ``conv_id``), ``n_turns`` and ``n_copies``.
    """
    turns = _turns(conversations, part_turns).select("conv", "turn", "part", "a", "b").distinct()
    sums = [F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"), F.count(F.lit(1)).alias("n")]
    parts = turns.groupBy("conv", "part").agg(*sums)
    earlier = Window.partitionBy("conv").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.select("conv", "part", *[
        F.coalesce(f(c).over(earlier), F.lit(0)).alias(f"{c}_before")
        for f, c in ((F.bit_xor, "a"), (F.bit_xor, "b"), (F.sum, "n"))])
    so_far = Window.partitionBy("conv", "part").orderBy("turn")
    prefixes = (turns.select("conv", "part", F.bit_xor("a").over(so_far).alias("a"),
                             F.bit_xor("b").over(so_far).alias("b"),
                             F.count(F.lit(1)).over(so_far).alias("n"))
                .join(before, ["conv", "part"])
                .select("conv", F.col("a").bitwiseXOR(F.col("a_before")).alias("a"),
                        F.col("b").bitwiseXOR(F.col("b_before")).alias("b"),
                        (F.col("n") + F.col("n_before")).alias("n")))
    whole = (parts.groupBy("conv").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"),
                                          F.sum("n").alias("n")))
    proper = (prefixes.join(whole.select("conv", F.col("n").alias("all_turns")), "conv")
              .where(F.col("n") < F.col("all_turns")).select("a", "b", "n").distinct())
    return (whole.groupBy("a", "b", "n").agg(F.min("conv").alias("conv"),
                                             F.count(F.lit(1)).alias("n_copies"))
            .join(proper, ["a", "b", "n"], "left_anti")
            .select("conv", F.col("n").alias("n_turns"), "n_copies"))


def render_chats(conversations: DataFrame, max_turns: int | None = None) -> DataFrame:
    """Each maximal conversation as training text, turns in order.

    A conversation is one row, unless ``max_turns`` asks for parts of so many
    turns: the texts of rising ``part`` then follow one another. Rows that repeat
    a turn count once. Turns of equal number follow in the order of role and
    text. A null turn comes first, a null role is ``unknown`` and a null text
    empty. A turn without a ``conv_id`` is a conversation of its own. Markers of
    turns inside roles and texts are escaped (see ``MARKER``), so that no text
    can pose as a turn, and line ends in roles become spaces.
    """
    keep = maximal_conversations(conversations)
    turns = _turns(conversations, max_turns or 1)
    turns = (turns if max_turns else turns.withColumn("part", F.lit(0).cast("long"))).join(keep, "conv")
    turns = (turns.groupBy("conv", "part", "n_turns", "n_copies")
             .agg(F.sort_array(F.collect_set(F.struct("turn", "role", "text"))).alias("turns")))

    def plain(text: Column) -> Column:
        return F.regexp_replace(text, MARKER, ESCAPED)

    pieces = F.transform("turns", lambda t: F.concat(
        F.lit(TURN_START), F.translate(plain(F.coalesce(t.role, F.lit("unknown"))), "\n", " "), F.lit(TURN_MIDDLE),
        plain(F.coalesce(t.text, F.lit(""))), F.lit(TURN_END)))
    return turns.select("conv.conv_id", "part", "n_turns", "n_copies",
                        F.array_join(pieces, "").alias("text"))
