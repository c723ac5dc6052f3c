"""Mixing sources to target weights by balanced sampling with the cube method.

A source of which the mix takes 1.4 times its words gives every document once, and each a second time with
probability 0.4. The cube method turns these probabilities into yes or no while it keeps two totals of the
source: its words and its documents. It moves three undecided documents at a time along the direction that
changes neither total, until one of them is decided. Blocks of a source fly side by side; what each leaves
undecided flies again together, until a few documents land on the combination nearest to the target.
"""

from __future__ import annotations

import math
import random
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.common import WORD, read_documents, store, text_of

#: Documents that one task decides at a time.
BLOCK_ROWS = 2_000
#: Documents that wait for the landing, which tries all their combinations with the two that a flight leaves.
LANDING_ROWS = 12
EDGE = 1e-9


def capped_targets(sizes: Mapping[str | None, int], weights: Mapping[str | None, float], share: float = 1.5,
                   most: float = 2.0) -> dict[str | None, float]:
    """Words to take from each source: ``share`` of all words by weight, at most ``most`` times a source's own.

    What a source can't give is shared out again among the others by weight.
    """
    left, free, targets = share * sum(sizes.values()), set(sizes), {}
    while free:
        unit = left / (sum(weights[s] for s in free) or 1)
        full = {s for s in free if unit * weights[s] > most * sizes[s]}
        targets |= {s: most * sizes[s] for s in full} if full else {s: unit * weights[s] for s in free}
        left -= sum(targets[s] for s in full)
        free = free - full if full else set()
    return targets


def _fly(chance: list[float], size: list[int], waiting: list[int], draw: random.Random) -> None:
    """Decide all but two of the ``waiting`` documents, in place, without changing expected documents or words."""
    moving: list[int] = []
    while True:
        while len(moving) < 3 and waiting:
            moving.append(waiting.pop())
        if len(moving) < 3:
            return
        a, b, c = moving
        way = (size[c] - size[b], size[a] - size[c], size[b] - size[a])
        if not any(way):
            way = (1, -1, 0)
        ahead = min((((1 - chance[i]) if w > 0 else chance[i]) / abs(w) for i, w in zip(moving, way) if w))
        back = min(((chance[i] if w > 0 else (1 - chance[i])) / abs(w) for i, w in zip(moving, way) if w))
        step = ahead if draw.random() * (ahead + back) < back else -back
        for i, w in zip(moving, way):
            chance[i] += step * w
            if not EDGE < chance[i] < 1 - EDGE:
                chance[i] = float(round(chance[i]))
        moving = [i for i in moving if chance[i] not in (0.0, 1.0)]


def _land(chance: list[float], size: list[int]) -> None:
    """Decide the last few documents: the combination whose words, then whose number, come nearest to the expected."""
    last = [i for i in range(len(chance)) if EDGE < chance[i] < 1 - EDGE]
    if not last:
        return
    choices = (np.arange(1 << len(last))[:, None] >> np.arange(len(last))) & 1
    p, s = np.array([chance[i] for i in last]), np.array([size[i] for i in last], dtype=float)
    best = np.lexsort((abs(choices.sum(axis=1) - p.sum()), np.round(abs(choices @ s - p @ s), 6)))[0]
    for i, taken in zip(last, choices[best]):
        chance[i] = float(taken)


def _decider(turn: int, seed: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def decide(rows: pd.DataFrame) -> pd.DataFrame:
        """One block of a source: fly, and land if it is the source's only block."""
        rows = rows.sort_values(["size", "doc_id"], kind="stable")
        source, block, blocks = rows[["source", "block", "blocks"]].iloc[0]
        chance, size = rows["chance"].tolist(), rows["size"].tolist()
        undecided = [i for i in range(len(chance)) if EDGE < chance[i] < 1 - EDGE]
        # Documents of all sizes wait for the landing: their sums come close to any rest.
        kept = {undecided[k * len(undecided) // LANDING_ROWS] for k in range(LANDING_ROWS)} if undecided else set()
        _fly(chance, size, [i for i in undecided if i not in kept], random.Random(f"{seed}/{turn}/{source}/{block}"))
        if blocks == 1:
            _land(chance, size)
        return rows.assign(chance=chance)

    return decide


def balanced_copies(docs: DataFrame, weights: Mapping[str | None, float] | None = None, share: float = 1.5,
                    most: float = 2.0, seed: int = 0, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """How often the mix takes each document: ``doc_id, source, size, source_size, target, copies, taken``.

    ``weights`` gives each source's weight; without it, sources in code-point order, null last, weigh 3, 1, 2
    and so on again. Sizes count words, a null text has none. The driver holds one row for each source, as
    it does the weights. Every row of a repeated document is decided by itself, other columns are ignored,
    an empty table gives an empty one, and the same rows and seed give the same mix.
    """
    spark = docs.sparkSession
    sizes = store(docs.select("doc_id", "source", F.regexp_count(text_of("text"), F.lit(WORD)).cast("long").alias("size")), "sizes")
    totals = {r.source: r for r in sizes.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect()}
    if weights is None:
        weights = dict(zip(sorted(totals, key=lambda s: (s is None, s or "")), _cycle((3, 1, 2))))
    targets = capped_targets({s: r["size"] for s, r in totals.items()}, weights, share, most)
    plan = [(s, r["size"], float(targets[s]), targets[s] / r["size"] if r["size"] else 0.0, math.ceil(r["rows"] / block_rows)) for s, r in totals.items()]
    plan = spark.createDataFrame(plan, "of string, source_size long, target double, ratio double, blocks long")
    turn, blocks = 0, max((math.ceil(r["rows"] / block_rows) for r in totals.values()), default=1)
    open_rows = (sizes.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("of"))).drop("of")
                 .withColumn("whole", F.floor("ratio")).withColumn("chance", F.col("ratio") - F.col("whole")).drop("ratio"))
    decided = []
    while True:
        rows = open_rows.withColumn("block", F.pmod(F.xxhash64("doc_id", "size", F.lit(turn)), F.col("blocks")))
        rows = store(rows.groupBy("source", "block").applyInPandas(_decider(turn, seed), rows.schema), "decided")
        if blocks == 1:
            decided.append(rows)
            break
        is_open = F.col("chance").between(EDGE, 1 - EDGE)
        decided.append(rows.where(~is_open))
        # Each block left LANDING_ROWS + 2 documents open at most, so blocks dwindle by a factor of a hundred.
        fewer = F.ceil(F.col("blocks") * (LANDING_ROWS + 2) / F.lit(block_rows))
        open_rows = rows.where(is_open).withColumn("blocks", F.when(F.col("blocks") == 1, 1).otherwise(fewer))
        turn, blocks = turn + 1, math.ceil(blocks * (LANDING_ROWS + 2) / block_rows)
    result = decided[0]
    for more in decided[1:]:
        result = result.unionByName(more)
    copies = (F.col("whole") + F.col("chance")).cast("long")
    return result.select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"))


def _cycle(values: tuple[float, ...]) -> Iterator[float]:
    while True:
        yield from values


def mixed(docs: DataFrame) -> DataFrame:
    """The documents as often as the mix takes them, with all their columns; rows that share an id share a decision."""
    copies = (balanced_copies(docs).groupBy("doc_id").agg(F.max("copies").alias("_copies"))
              .withColumnRenamed("doc_id", "_id").where("_copies > 0"))
    taken = docs.join(copies, F.col("doc_id").eqNullSafe(F.col("_id")))
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(docs.columns)


def mix_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document the mix takes, beside its source's size and target."""
    return balanced_copies(read_documents(spark, source_dir)).select("doc_id", "size", "source_size", "target", "taken", "source", "copies")
