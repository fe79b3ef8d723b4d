"""Render logged conversations for training, each once and in its longest form.

A chat log holds a snapshot after every turn, so short conversations are often
the opening of longer ones. Each conversation's turns are hashed in a rolling
way, which names every prefix. A conversation whose whole hash is the prefix of
a longer one is left out, and of equal ones the smallest conv_id stays. What is
left is written in a chat format.

Defined cases: turns are put in the order of their number, then role and text,
and a repeated row counts once. Rows without a conv_id belong to no conversation.
A null role reads ``user``, a null text is empty. Format marks inside a text are
broken up, so that no text can open a turn of its own. A conversation is one
row, so it has to fit in memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mavuno.llm.arrays import bound, running
from mavuno.llm.groups import cut_lineage

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def gathered(turns: DataFrame) -> DataFrame:
    """One row a conversation: conv_id, its turns in order, and the hash of each prefix."""
    turn = F.struct("turn", F.coalesce("role", F.lit("user")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = turns.filter("conv_id is not null").groupBy("conv_id").agg(F.array_sort(F.collect_set(turn)).alias("turns"))

    def rolled(turns: Column) -> Column:
        """Two 64-bit hashes of each prefix: of every turn with its place, rolled up by exclusive or."""
        each = F.transform(turns, lambda t, at: F.struct(*(F.xxhash64(F.lit(seed), at, t["role"], t["text"]).alias(f"h{seed}") for seed in (1, 2))))
        both = lambda a, b: F.struct(*(a[h].bitwiseXOR(b[h]).alias(h) for h in ("h1", "h2")))
        return running(each, both, F.struct(*(F.lit(0).cast("long").alias(h) for h in ("h1", "h2"))))

    return whole.withColumn("prefixes", bound(F.col("turns"), rolled))


def longest_only(conversations: DataFrame) -> DataFrame:
    """Without conversations that open a longer one or repeat one with a smaller id."""
    last = F.element_at("prefixes", -1)
    named = conversations.withColumn("whole", last)
    opened = named.select(F.explode(F.slice("prefixes", F.lit(1), F.size("prefixes") - 1)).alias("whole")).distinct()
    # Copies are counted before the join, so that a conversation logged very often takes one row there.
    once = named.groupBy("whole").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("copies"))
    kept = once.join(opened, "whole", "left_anti")
    return named.drop("whole").join(kept.select("conv_id", "copies"), "conv_id")


def rendered(turns: Column) -> Column:
    """All turns as one text."""
    plain = lambda text: F.replace(text, F.lit("<|"), F.lit("< |"))
    return F.array_join(F.transform(turns, lambda t: F.concat(F.lit(OPEN), plain(t["role"]), F.lit("\n"), plain(t["text"]), F.lit(CLOSE + "\n"))), "")


def format_chats(turns: DataFrame) -> DataFrame:
    """conv_id, n_turns, copies (equal conversations, itself included) and text of each maximal conversation."""
    kept = longest_only(cut_lineage(gathered(turns)))
    return kept.select("conv_id", F.size("turns").cast("long").alias("n_turns"), "copies", rendered(F.col("turns")).alias("text"))
