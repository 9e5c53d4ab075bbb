"""Interleave sources in the shares of their target weights by Pfair scheduling.

Each source's documents are cut into blocks of equal size, and each slot of the mix takes one block. All sources
last in proportion to their weights; when one has no blocks left, the others share its slots. So the
share due to a source by any slot is a plain sum over the sources, and so are the slots where a block is released
(the share reaches its number) and due (the share reaches the next one). The earliest deadline among released
blocks gets each slot, which keeps every source less than one block from its exact share all the time.

The mix is planned in cycles of many slots side by side. What a cycle leaves waiting is the start of the
next. It is guessed at first; cycles that began with a wrong guess are planned again. Two plans of a
cycle that begin differently soon meet, so a few passes give the plan that a single pass from slot to slot would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from climhaz.llm.storage import stored, table

CYCLE = 1000  # slots that are planned in one go
LEAST_SHARE = 0.001  # of the mix, for sources without a given weight
RUN_BLOCKS = 10_000  # blocks of a source that are listed in one go
LANE_ROWS = 100_000  # documents of a source that are put in order in one go, about
BLOCK_SIZE = 100_000  # characters


def target_weights(totals: DataFrame, weights: dict[str, float] | None, power: float) -> DataFrame:
    """``(source, weight)`` from given weights, or from the sources' sizes to a power.
    A source that ``weights`` doesn't name gets the least share."""
    if weights is None:
        weight = F.pow(F.greatest("size", F.lit(1)).cast("double"), F.lit(power))
    else:
        known = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair]) if weights else F.lit(None).cast("map<string,double>")
        weight = F.coalesce(known[F.col("source")].cast("double"), F.lit(0.0))
    total = F.sum("weight").over(Window.partitionBy(F.lit(0)))
    least = F.when(total > 0, total * LEAST_SHARE).otherwise(1.0)
    return totals.withColumn("weight", weight).withColumn("weight", F.when(F.col("weight") > 0, F.col("weight")).otherwise(least))


def block_windows(totals: DataFrame) -> DataFrame:
    """``(source, i, block, release, due)``: the slots from ``release`` to before ``due`` in which each block may be
    taken, from ``(source, weight, blocks)``; i numbers the sources."""
    listed = totals.where("blocks > 0").agg(F.array_sort(F.collect_list(
        F.struct("source", F.col("weight").cast("double").alias("weight"), F.col("blocks").cast("long").alias("blocks")))).alias("all"))
    runs = listed.select("all", F.posexplode("all").alias("i", "own"))
    runs = runs.select("*", F.explode(F.expr(f"sequence(0L, (own.blocks - 1) DIV {RUN_BLOCKS})")).alias("run")).repartition("i", "run")
    blocks = runs.select("all", "i", "own", F.explode(F.expr(f"sequence(run * {RUN_BLOCKS}, least((run + 1) * {RUN_BLOCKS}, own.blocks) - 1)")).alias("block"))
    # The slot by which a source's share reaches n blocks: what all sources have had by then.
    slot = "round(aggregate(all, 0D, (s, x) -> s + least(x.weight * ({n} / own.weight), CAST(x.blocks AS double))), 6)"
    return blocks.select("own.source", "i", "block", F.floor(F.expr(slot.format(n="block"))).alias("release"),
                         F.ceil(F.expr(slot.format(n="(block + 1)"))).alias("due"))


# Takes the waiting block with the earliest deadline in each slot of a cycle.
_EARLIEST_DEADLINE_FIRST = """
aggregate(
    slots,
    named_struct('waiting', waiting, 'taken', slice(waiting, 1, 0)),
    (s, slot) -> named_struct(
        'waiting', array_except(concat(s.waiting, slot.new), array(array_min(concat(s.waiting, slot.new)))),
        'taken', concat(s.taken, array(array_min(concat(s.waiting, slot.new))))))
"""


def schedule(totals: DataFrame, cycle: int = CYCLE) -> DataFrame:
    """``(source, block, position)`` for every block of every source, from ``(source, weight, blocks)``.
    Positions run from 0 without gaps."""
    blocks = stored(block_windows(totals), "block-windows")
    job = F.struct("due", "i", "block")
    every_slot = totals.sparkSession.range(blocks.count()).select(F.col("id").alias("release"), F.lit(None).cast("struct<due:bigint,i:int,block:bigint>").alias("job"))
    slots = blocks.select("release", job.alias("job")).union(every_slot).groupBy("release").agg(F.collect_list("job").alias("new"))
    number = F.expr(f"release DIV {cycle}")
    cycles = slots.groupBy(number.alias("cycle")).agg(F.array_sort(F.collect_list(F.struct("release", "new"))).alias("slots"))

    # The first guess: of the blocks that may wait at the start of a cycle, those due last do.
    before = Window.partitionBy(F.lit(0)).orderBy("cycle").rowsBetween(Window.unboundedPreceding, -1)
    counts = blocks.groupBy(number.alias("cycle")).count().select("cycle", (F.coalesce(F.sum("count").over(before), F.lit(0)) - F.col("cycle") * cycle).alias("n_waiting"))
    across = blocks.where(f"(due - 1) DIV {cycle} > release DIV {cycle}")
    across = across.select(F.explode(F.expr(f"sequence(release DIV {cycle} + 1, (due - 1) DIV {cycle})")).alias("cycle"), job.alias("job"))
    guess = across.groupBy("cycle").agg(F.sort_array(F.collect_list("job"), asc=False).alias("may"))
    nothing = F.expr("CAST(array() AS array<struct<due:bigint,i:int,block:bigint>>)")
    cycles = cycles.join(counts, "cycle", "left").join(guess, "cycle", "left")
    waiting = F.array_sort(F.slice(F.coalesce("may", nothing), F.lit(1), F.greatest(F.coalesce("n_waiting", F.lit(0)), F.lit(0)).cast("int")))
    cycles = stored(cycles.select("cycle", "slots", waiting.alias("waiting")), "mix-cycles")

    def planned(some: DataFrame) -> DataFrame:
        plan = some.withColumn("plan", F.expr(_EARLIEST_DEADLINE_FIRST))
        return plan.select("cycle", "waiting", "plan.taken", F.array_sort("plan.waiting").alias("left_over"))

    plans = stored(planned(cycles), "mix-plans")
    while True:
        begins = plans.select((F.col("cycle") + 1).alias("cycle"), F.col("left_over").alias("begin"))
        wrong = stored(plans.join(begins, "cycle").where("waiting != begin").select("cycle", F.col("begin").alias("waiting")), "wrong-guesses")
        if wrong.isEmpty():
            break
        again = planned(cycles.drop("waiting").join(wrong, "cycle"))
        plans = stored(plans.join(wrong.select("cycle"), "cycle", "left_anti").unionByName(again), "mix-plans")
    places = plans.select("cycle", F.posexplode("taken").alias("slot", "x")).select("x.i", "x.block", (F.col("cycle") * cycle + F.col("slot")).alias("position"))
    names = blocks.where("block = 0").select("i", "source")
    return places.join(names, "i").select("source", "block", "position")


def mix_sources(docs: DataFrame, size: str = "length(text)", weights: dict[str, float] | None = None, power: float = 0.5,
                block_size: int = BLOCK_SIZE) -> DataFrame:
    """``docs`` with ``mix_block`` (number of the block in its source), ``mix_position``
    (slot of the block in the whole mix) and ``mix_order`` (place in the block).

    Every row stays; sort by the position and the order to read the mix. ``docs`` needs
    ``doc_id`` and ``source``; a NULL source is one of its own, and a NULL size counts as 0. A document belongs to the
    block in which it starts. Documents of a source are ordered by a hash of their ids. Lanes are
    ranges of the hash that are summed apart, so no task holds a whole source; their number grows with
    the documents and does not change the order.
    """
    added = ("mix_block", "mix_position", "mix_order")
    rows = docs.drop(*added).withColumn("_size", F.coalesce(F.expr(size).cast("long"), F.lit(0).cast("long")))
    bits = max(6, (docs.count() // LANE_ROWS).bit_length())
    rows = rows.withColumn("_hash", F.xxhash64("doc_id")).withColumn("_lane", F.shiftrightunsigned("_hash", 64 - bits))
    lanes = stored(rows.groupBy("source", "_lane").agg(F.sum("_size").alias("size")), "source-lanes")
    totals = lanes.groupBy("source").agg(F.sum("size").alias("size")).withColumn("blocks", F.floor(F.col("size") / block_size) + 1)
    plan = stored(schedule(target_weights(totals, weights, power)), "mix-schedule")

    before = Window.partitionBy("source").orderBy("_lane").rowsBetween(Window.unboundedPreceding, -1)
    lanes = lanes.withColumn("lane_start", F.coalesce(F.sum("size").over(before), F.lit(0)))
    lanes = stored(lanes.select(F.col("source").alias("_s"), F.col("_lane").alias("_l"), "lane_start"), "lane-starts")

    inside = Window.partitionBy("source", "_lane").orderBy("_hash", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_before", F.coalesce(F.sum("_size").over(inside), F.lit(0)))
    rows = rows.join(lanes, rows.source.eqNullSafe(lanes._s) & (rows._lane == lanes._l))
    rows = rows.withColumn("mix_order", F.col("lane_start") + F.col("_before"))
    rows = rows.withColumn("mix_block", F.floor(F.col("mix_order") / block_size))
    plan = plan.select(F.col("source").alias("_p"), F.col("block").alias("_block"), F.col("position").alias("mix_position"))
    rows = rows.join(plan, rows.source.eqNullSafe(plan._p) & (rows.mix_block == plan._block))
    return rows.select(*[f"`{name}`" for name in docs.drop(*added).columns], *added)


def in_mix_order(mixed: DataFrame) -> DataFrame:
    """Rows of ``mix_sources`` in the order of the mix, without its columns."""
    keys = ["mix_position", "mix_order", "doc_id"]
    return mixed.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("mix_block", "mix_position", "mix_order")


def mixed_documents(spark, sf_dir: str) -> DataFrame:
    """Place of every document in a mix that weights sources by the root of their sizes."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "source", F.length("text").alias("n_chars"))
    return mix_sources(docs, size="n_chars")
