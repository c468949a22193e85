"""Mix document sources to target word shares by pivotal dependent rounding.

A source's target divided by its size is the number of copies its documents get on average.
The whole part is taken of every document; the fraction becomes a probability of one more
copy. Two documents at a time trade probability, weighted by their words, in a random
direction until one of them is decided. A trade keeps the expected copies of both documents
and the words of the pair, so a source misses its target by less than one document.

Documents are decided in small groups. Each group leaves at most one undecided document and holds
back a few others; these meet in groups of the next level, up to one group per source. There, the
documents held back make up for the last rounding error.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.llm.staging import ROW_KEY, RunFolder, read_table, with_row_key, word_count

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_COPIES = 2
#: Documents decided together; a thousand groups meet in one of the next level.
GROUP_ROWS = 1000


def source_targets(
    sized: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most_copies: float = MOST_COPIES
) -> DataFrame:
    """``source, documents, source_size, longest, target`` from ``sized(source, size)``.

    Sources in code-point order, NULL last, take ``weights`` in turn. They divide ``share`` times
    all words; no target exceeds ``most_copies`` times its source, and what a full source leaves
    is divided among the others by weight. With sources ordered by how soon they fill up, each
    is full exactly when the even level without all earlier ones would overfill it.
    """
    totals = sized.groupBy("source").agg(F.count("*").alias("documents"), F.sum("size").alias("source_size"), F.max("size").alias("longest"))
    turn = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    weighted = totals.select(
        "*", F.get(F.array(*(F.lit(float(w)) for w in weights)), F.pmod(turn, F.lit(len(weights)))).alias("weight")
    ).withColumn("most", F.col("source_size") * F.lit(float(most_copies)))
    everything = Window.partitionBy()
    by_room = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").isNull(), "source")
    onward = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    level = (
        F.sum("source_size").over(everything) * F.lit(float(share)) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    ) / F.sum("weight").over(onward)
    full = F.col("level") * F.col("weight") >= F.col("most")
    common = F.min(F.when(~F.col("full"), F.struct("room", "level"))).over(everything)["level"]
    return (
        weighted.withColumns({"level": level, "room": F.col("most") / F.col("weight")})
        .withColumn("full", full)
        .withColumn("target", F.when(F.col("full"), F.col("most")).otherwise(common * F.col("weight")))
        .select("source", "documents", "source_size", "longest", "target")
    )


def decide(group: pd.DataFrame, *, last: bool) -> pd.DataFrame:
    """Round the ``chance`` of a group's documents to 0 or 1, but for at most one of them.

    ``luck`` holds each document's own uniform random number. In the ``last`` group of a source
    the remaining document is taken or left, and what that adds or takes is made up for by smaller
    documents of the group, as far as whole documents can. Of both ways the closer one counts.
    """
    group = group.sort_values(["size", *ROW_KEY], ascending=False, kind="stable")
    size, luck = group["size"].to_numpy(float), group["luck"].to_numpy()
    chance = group["chance"].to_numpy().copy()
    chance[size == 0] = luck[size == 0] < chance[size == 0]
    tradable = (chance > 0) & (chance < 1)
    held = -1
    for new in np.flatnonzero(tradable):
        if held < 0:
            held = new
            continue
        up = min((1 - chance[held]) * size[held], chance[new] * size[new])
        down = min(chance[held] * size[held], (1 - chance[new]) * size[new])
        words = up if luck[new] * (up + down) < down else -down
        for one, moved in ((held, words), (new, -words)):
            chance[one] += moved / size[one]
            if min(chance[one], 1 - chance[one]) < 1e-9:
                chance[one] = round(chance[one])
        undecided = [one for one in (held, new) if 0 < chance[one] < 1]
        held = undecided[0] if undecided else -1
    if last and held >= 0:
        smaller = np.flatnonzero((size > 0) & (size < size[held]) & tradable)
        ways = []
        for side in (round(chance[held]), 1 - round(chance[held])):
            rounded, surplus = chance.copy(), (side - chance[held]) * size[held]
            rounded[held] = side
            for one in smaller:
                change = size[one] * (1 - 2 * rounded[one])
                if abs(surplus + change) < abs(surplus):
                    rounded[one] = 1 - rounded[one]
                    surplus += change
            ways.append((abs(surplus), rounded))
        chance = min(ways, key=lambda way: way[0])[1]
    return group.assign(chance=chance)


def decide_part(part: pd.DataFrame, *, level: int) -> pd.DataFrame:
    """Decide one of a source's groups, the last one if the source has no other at this ``level``.

    Other groups hold back documents for the last one: together twice the words of the source's
    longest document, which is enough to balance it whether it is taken or left.
    """
    groups = -(-int(part["documents"].iloc[0]) // GROUP_ROWS**level)
    if groups <= 1:
        return decide(part, last=True)
    longest = part["longest"].iloc[0]
    small = part[(part["chance"] > 0) & (part["chance"] < 1) & (part["size"] > 0) & (2 * part["size"] <= longest)].sort_values(ROW_KEY)
    before = small["size"].cumsum() - small["size"]
    held_back = part.index.isin(small.index[before < 2 * longest / groups])
    return pd.concat([decide(part[~held_back], last=False), part[held_back]])


def plan_mix(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = WEIGHTS,
    share: float = SHARE,
    most_copies: float = MOST_COPIES,
    seed: int = 0,
) -> DataFrame:
    """One row per document: its id, row key, ``size, source_size, target, copies, taken``.

    ``size`` counts words (runs without ASCII white space), 0 for a NULL text; ``taken`` is
    ``copies`` times ``size``. A NULL source is a source of its own. The result depends on the
    documents and ``seed`` alone, not on their order or partitions. Repeated rows are decided
    one by one. Other columns of ``docs`` play no part.
    """
    folder = RunFolder(docs.sparkSession, "mixing")
    narrow = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.col(source_col).alias("source"))
    sized = folder.write(
        with_row_key(narrow, "doc_id", "text").select("doc_id", "source", *ROW_KEY, word_count(F.col("text")).alias("size")),
        "sizes",
    )
    targets = folder.write(source_targets(sized, weights, share, most_copies), "targets")
    largest = targets.agg(F.max("documents")).first()[0] or 0

    mean = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    entries = sized.join(targets, sized["source"].eqNullSafe(targets["source"])).select(
        sized["doc_id"], sized["source"], *ROW_KEY, "size", "documents", "source_size", "longest", "target",
        F.floor(mean).alias("whole"), (mean - F.floor(mean)).alias("chance"),
    )
    settled, level, groups = [], 0, largest
    while level == 0 or groups > 1:
        level += 1
        groups = -(-groups // GROUP_ROWS)
        own_groups = F.ceil(F.col("documents") / F.lit(GROUP_ROWS**level))
        entries = entries.withColumns(
            {
                "part": F.pmod(F.xxhash64(*ROW_KEY, F.lit(seed), F.lit(level)), own_groups),
                "luck": _uniform(F.xxhash64(*ROW_KEY, F.lit(level), F.lit(seed))),
            }
        )
        decided = folder.write(
            entries.groupBy("source", "part").applyInPandas(partial(decide_part, level=level), entries.schema),
            f"decided_{level}",
        )
        undecided = (F.col("chance") > 0) & (F.col("chance") < 1)
        settled.append(decided.where(~undecided))
        entries = decided.where(undecided)
    result = settled[0]
    for more in settled[1:]:
        result = result.unionByName(more)
    copies = F.col("whole") + F.col("chance").cast("long")
    return result.select(
        F.col("doc_id").alias(id_col), *ROW_KEY, "size", "source_size", "target",
        copies.alias("copies"), (copies * F.col("size")).alias("taken"),
    )


def _uniform(hashed: Column) -> Column:
    """A number in [0, 1) from a 64-bit hash."""
    return F.shiftrightunsigned(hashed, 11) / F.lit(2.0**53)


def mix_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with each document repeated as often as the mix takes it, columns unchanged.

    Takes the options of :func:`plan_mix`. Rows that repeat both id and text are one document,
    taken as often as all of them together.
    """
    plan = plan_mix(docs, id_col, text_col, **options)
    copies = plan.groupBy(*ROW_KEY).agg(F.sum("copies").alias("_copies")).where("_copies > 0")
    single = with_row_key(docs, id_col, text_col).dropDuplicates(ROW_KEY)
    repeated = single.join(copies, ROW_KEY).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    return repeated.select(*(F.col(f"`{c}`") for c in docs.columns))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return plan_mix(read_table(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken", "copies")
