"""Mixing sources of documents to target weights by weighted fair queueing.

Every source queues its documents in a shuffled order, over and over.  A
document's virtual finish time is the number of its source's words served up
to and including it, divided by the source's target.  The mix serves all
queues in order of that time and stops at the total budget, so every source is
served close to its target whatever the sizes of its documents.

The shuffled order is the order of a hash, so a source's served documents are
those up to one hash value.  The plan is therefore one small row per source,
and taking the mix needs no shuffle of the texts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlab.llm.tables import stored

WORD = r"[^\x20\x09-\x0D]+"
QUEUE_BLOCK_ROWS = 20_000


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def _queue_key() -> Column:
    return F.xxhash64("doc_id", "text")


def source_targets(sizes: DataFrame, weights: Sequence[float], most_repeats: int, budget: float | None = None) -> DataFrame:
    """Words to take of each source: ``source, source_size, weight, target``.

    Sources in code point order, null last, get the weights in turn.  The
    budget (all words, if not given) is shared by weight.  No target exceeds
    ``most_repeats`` times the source; what that leaves is shared among the
    others by weight, again until it fits.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    sources = stored(
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int"))),
        "mix-sources",
    )
    most = F.col("source_size") * float(most_repeats)
    whole = float(sources.agg(F.sum("source_size")).first()[0] or 0)
    budget = whole if budget is None else min(float(budget), whole * most_repeats)
    level, full = 0.0, -1
    while True:
        capped = most <= F.col("weight") * level
        now, used, open_weight = sources.agg(
            F.count_if(capped), F.sum(F.when(capped, most)), F.sum(F.when(~capped, F.col("weight")))
        ).first()
        if now == full or not open_weight:
            break
        full, level = now, (budget - (used or 0.0)) / open_weight
    return sources.withColumn("target", F.least(most, F.col("weight") * level))


def mix_plan(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), most_repeats: int = 3, budget: float | None = None) -> DataFrame:
    """One row per source: its target, and how far its queue is served.

    ``sizes`` has ``source, size, key``.  ``rounds`` is the number of times the
    whole source is taken; documents with a key up to ``last_key`` are taken
    once more.
    """
    blocks = max(1, sizes.count() // QUEUE_BLOCK_ROWS)
    targets = source_targets(sizes, weights, most_repeats, budget)
    block = F.floor((F.col("key") / 2.0**64 + 0.5) * blocks).cast("long")
    queue = sizes.where("size > 0").withColumn("block", block)
    by_block = queue.groupBy("source", "block").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    by_block = by_block.select(
        F.col("source").alias("s"), F.col("block").alias("b"), F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before")
    )
    served = F.col("before") + F.sum("size").over(Window.partitionBy("source", "block").orderBy("key"))
    queue = queue.join(by_block, F.col("source").eqNullSafe(F.col("s")) & (F.col("block") == F.col("b"))).withColumn("served", served)
    queue = stored(queue.select("source", "key", "size", "served"), "mix-queue")

    of = targets.select(F.col("source").alias("s"), "source_size", "target")
    timed = queue.join(of, F.col("source").eqNullSafe(F.col("s"))).where("target > 0")
    timed = timed.withColumn("lap", F.explode(F.sequence(F.lit(0), F.lit(most_repeats - 1))))
    timed = timed.select("size", ((F.col("served") + F.col("lap") * F.col("source_size")) / F.col("target")).alias("finish"))
    stop = _finish_at_budget(timed, targets, blocks)

    words = F.col("target") * F.lit(stop) * (1 + 1e-12)
    targets = targets.withColumn("rounds", F.when(F.col("target") > 0, F.floor(words / F.col("source_size"))).otherwise(0).cast("int"))
    rest = targets.select(F.col("source").alias("s"), (words - F.col("rounds") * F.col("source_size")).alias("rest"))
    last = queue.join(rest, F.col("source").eqNullSafe(F.col("s"))).where("served <= rest").groupBy("s").agg(F.max("key").alias("last_key"))
    plan = targets.join(last, F.col("source").eqNullSafe(F.col("s")), "left").drop("s")
    return stored(plan.withColumn("last_key", F.when(F.col("rounds") < most_repeats, F.col("last_key"))), "mix-plan")


def _finish_at_budget(timed: DataFrame, targets: DataFrame, blocks: int) -> float:
    """The finish time of the last document that the budget still pays for.

    The global order is cut into even ranges of time; only the range in which
    the budget runs out is sorted row by row.
    """
    budget = targets.agg(F.sum("target")).first()[0] or 0.0
    slot = F.floor(F.col("finish") * blocks * 64)
    running = Window.orderBy("slot").rowsBetween(Window.unboundedPreceding, 0)
    slots = timed.groupBy(slot.alias("slot")).agg(F.sum("size").alias("words")).withColumn("total", F.sum("words").over(running))
    crossing = slots.where(F.col("total") > budget * (1 + 1e-12)).orderBy("slot").first()
    if crossing is None:
        return 1.0
    running = Window.orderBy("finish").rangeBetween(Window.unboundedPreceding, 0)
    inside = timed.where(slot == crossing["slot"]).withColumn("total", F.sum("size").over(running) + (crossing["total"] - crossing["words"]))
    last = inside.where(F.col("total") <= budget * (1 + 1e-12)).agg(F.max("finish")).first()[0]
    return float(last) if last is not None else crossing["slot"] / (blocks * 64)


def _copies(key: str, rounds: str, last_key: str) -> Column:
    return F.col(rounds) + F.coalesce(F.col(key) <= F.col(last_key), F.lit(False)).cast("int")


def mix_report(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most_repeats: int = 3) -> DataFrame:
    """What the mix takes of every document: ``doc_id, size, source_size, target, taken, source, copies``.

    One row per input row.  A null source is a source of its own; a null or
    empty text has size 0 and is never taken; equal rows are taken alike.
    """
    sizes = stored(docs.select("doc_id", "source", word_count().alias("size"), _queue_key().alias("key")), "mix-sizes")
    plan = mix_plan(sizes, weights, most_repeats).withColumnRenamed("source", "s")
    rows = sizes.join(plan, F.col("source").eqNullSafe(F.col("s")))
    copies = F.when(F.col("size") > 0, _copies("key", "rounds", "last_key")).otherwise(0)
    return rows.select(
        "doc_id", "size", "source_size", "target", (copies * F.col("size")).alias("taken"), "source", copies.alias("copies")
    )


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most_repeats: int = 3) -> DataFrame:
    """The mixed documents, with the columns of the input; a document taken twice is there twice."""
    keys = ["source", word_count().alias("size"), _queue_key().alias("key")]
    plan = mix_plan(stored(docs.select(*keys), "mix-sizes"), weights, most_repeats).select(F.struct("source", "rounds", "last_key").alias("plan"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), *keys).join(plan, F.col("source").eqNullSafe(F.col("plan.source")))
    copies = F.when(F.col("size") > 0, _copies("key", "plan.rounds", "plan.last_key")).otherwise(0)
    return rows.select("row", F.explode(F.array_repeat(F.lit(0), copies))).select("row.*")
