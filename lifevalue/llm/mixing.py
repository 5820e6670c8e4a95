"""Mixing sources to target weights, with DataFrame functions only.

The words of each source lie end to end on a line that is cut into blocks of
one length.  The mix is a row of slots, a shard at a time.  Each slot draws
its source, so a shard's source counts are multinomial.  A source's slots are
numbered through, and a pseudorandom permutation of its block numbers, new for
every pass, says which block each takes.  Joining slots and documents by
source and block tells which words of which document the mix holds.

Numbering a source with a third of all rows never needs one task: rows are
dealt into buckets by hash, buckets are summed, and each bucket is numbered
from its own start.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lifevalue.llm.tables import saved

#: Words in a block, slots in a shard, and rows that are numbered together, about.
BLOCK, SHARD, BUCKET = 256, 4096, 20_000
#: The most times the mix repeats any word.
PASSES = 3
#: Weights of the sources in code-point order, repeated as often as needed.
WEIGHTS = (5, 2, 1)
WORD = r"[^\x20\x09-\x0D]+"
#: Steps of the block shuffle; each may swap a block with another.
SWAPS = 48
#: Cells that speed up finding the source of a draw.
CELLS = 4096


def numbered(df: DataFrame, group: str, size: str, buckets: int, *order: str) -> DataFrame:
    """Add ``start``: the total ``size`` of the rows before each row of its ``group``, in hash order.

    Equal rows may swap places; as they are equal, the result is the same.
    """
    hashed = df.withColumn("_hash", F.xxhash64(*order)).withColumn("_bucket", F.pmod("_hash", F.lit(buckets)))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    begin = (hashed.groupBy(group, "_bucket").agg(F.sum(size).alias("_total"))
             .withColumn("_begin", F.coalesce(F.sum("_total").over(before), F.lit(0))).drop("_total"))
    own = Window.partitionBy(group, "_bucket").orderBy("_hash", *order).rowsBetween(Window.unboundedPreceding, -1)
    return (hashed.withColumn("_own", F.coalesce(F.sum(size).over(own), F.lit(0)))
            .join(begin, [group, "_bucket"]).withColumn("start", F.col("_begin") + F.col("_own"))
            .drop("_hash", "_bucket", "_own", "_begin"))


def targets(sizes: DataFrame, weights=WEIGHTS, passes: int = PASSES) -> DataFrame:
    """Words that each source gives to a mix as large as all sources together.

    ``sizes`` holds ``source`` (null last) and ``source_size``; the table of
    sources is small, as each has a weight.  A target stops at ``passes``
    times its source's size and the excess goes to the others by weight, which
    comes to ``least(limit, weight * level)`` with one common level.  In the
    order of limit by weight, the level is the first that the next source's
    limit doesn't undercut.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    ranked = sizes.withColumn("weight", F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(in_order) - 1) % len(weights) + 1))
    limit = passes * F.col("source_size").cast("double")
    by_level = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before, everyone = by_level.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    level = ((F.sum(F.col("source_size").cast("double")).over(everyone) - F.coalesce(F.sum(limit).over(before), F.lit(0.0)))
             / (F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    return (ranked.withColumn("_level", level)
            .withColumn("_common", F.max(F.when(F.col("_level") * F.col("weight") <= limit, F.col("_level"))).over(everyone))
            .withColumn("target", F.coalesce(F.least(limit, F.col("_common") * F.col("weight")), limit))
            .drop("_level", "_common"))


def draw_slots(spark, sources: DataFrame, slots: int, seed: int) -> DataFrame:
    """The mix's slots ``(shard, slot, source_id, number)``.

    ``sources`` holds ``source_id`` and ``quota``, its slots in the whole mix,
    which add up to ``slots``.  Draws miss the quotas by chance, about their square root; the last slots
    of a source beyond its quota are handed to sources short of theirs.
    """
    before = Window.orderBy("source_id").rowsBetween(Window.unboundedPreceding, -1)
    spans = sources.withColumn("low", F.coalesce(F.sum("quota").over(before), F.lit(0))).withColumn(
        "high", F.col("low") + F.col("quota")).where("quota > 0")
    cell = lambda x: F.floor(x * F.lit(CELLS) / F.lit(slots)).cast("int")
    cells = spans.select("source_id", "low", "high", F.explode(F.sequence(cell(F.col("low")), cell(F.col("high") - 1))).alias("cell"))
    draws = spark.range(slots).select(
        F.floor(F.col("id") / SHARD).alias("shard"), F.col("id").alias("slot"),
        F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(slots)).alias("draw"))
    drawn = (draws.withColumn("cell", cell(F.col("draw"))).join(cells, "cell").where("low <= draw and draw < high")
             .select("shard", "slot", "source_id"))
    counts = drawn.groupBy("source_id", "shard").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("source_id").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    begin = counts.select("source_id", "shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("begin"))
    within = Window.partitionBy("source_id", "shard").orderBy("slot")
    placed = (drawn.withColumn("_n", F.row_number().over(within) - 1).join(begin, ["source_id", "shard"])
              .select("shard", "slot", "source_id", (F.col("begin") + F.col("_n")).alias("number")))

    totals = (sources.join(counts.groupBy("source_id").agg(F.sum("n").alias("n")), "source_id", "left")
              .select("source_id", "quota", F.coalesce("n", F.lit(0)).alias("n")))
    over, short = F.greatest(F.col("n") - F.col("quota"), F.lit(0)), F.greatest(F.col("quota") - F.col("n"), F.lit(0))
    totals = (totals.withColumn("over_before", F.coalesce(F.sum(over).over(before), F.lit(0)))
              .withColumn("short_before", F.coalesce(F.sum(short).over(before), F.lit(0))))
    spare = totals.where("quota > n").select(
        F.col("source_id").alias("new_id"), "short_before", F.posexplode(F.sequence("n", F.col("quota") - 1)).alias("i", "new_number")
    ).select("new_id", "new_number", (F.col("short_before") + F.col("i")).alias("spare"))
    known = placed.join(totals.select("source_id", "quota", "over_before"), "source_id")
    beyond = known.where("number >= quota").withColumn("spare", F.col("over_before") + F.col("number") - F.col("quota"))
    return known.where("number < quota").select("shard", "slot", "source_id", "number").unionByName(
        beyond.join(spare, "spare").select("shard", "slot", F.col("new_id").alias("source_id"),
                                           F.col("new_number").alias("number")))


def block_of(number, blocks, source, seed: int):
    """The block that a source's slot ``number`` takes: each pass shuffles all blocks anew.

    A swap-or-not shuffle works out one slot's block without listing the
    others.  Each step pairs every block with one other, and a hash of the pair
    says whether the two change places, so blocks stay different.
    """
    lap = F.floor(number / blocks)

    def swapped(place, step):
        other = F.pmod(F.pmod(F.xxhash64(source, lap, F.lit(seed), step), blocks) - place, blocks)
        swap = F.xxhash64(source, lap, F.lit(seed), step, F.greatest(place, other), F.lit("swap")) < 0
        return F.when(swap, other).otherwise(place)

    return F.aggregate(F.sequence(F.lit(1), F.lit(SWAPS)), (number % blocks).cast("long"), swapped)


def mix(docs: DataFrame, weights=WEIGHTS, passes: int = PASSES, block: int = BLOCK, seed: int = 17,
        key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """How much of each document a mix takes that is as large as all documents together.

    Returns the key, ``size`` (words of the text), ``source_size``, ``target``
    (words wanted of its source) and ``taken`` (words the mix holds of it,
    repeats counted, at most ``passes`` times its size).  The same rows and
    seed give the same mix.

    A null source is a source of its own.  Null texts and texts without a word
    have size 0 and are never taken.  Repeated rows are separate documents.
    Other columns are ignored; an empty table gives no rows.
    """
    sized = saved(docs.select(F.col(key).alias("_key"), F.col(source).alias("source"),
                              F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "sizes")
    totals = targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("rows")),
                     weights, passes)
    blocks = F.ceil(F.col("source_size") / block)
    quota = F.when(F.col("source_size") > 0, F.round(F.col("target") * blocks / F.col("source_size"))).otherwise(0)
    sources = saved(totals.withColumns({
        "source_id": F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())), "blocks": blocks,
        "quota": quota.cast("long")}), "sources")
    slots, rows = sources.agg(F.coalesce(F.sum("quota"), F.lit(0)), F.coalesce(F.sum("rows"), F.lit(0))).first()

    named = sized.join(sources.select(F.col("source").alias("_source"), "source_id", "source_size", "target"),
                       F.col("source").eqNullSafe(F.col("_source"))).drop("source", "_source")
    none = named.where("size = 0")
    held = numbered(named.where("size > 0"), "source_id", "size", 1 + rows // BUCKET, "_key", "size")
    last = F.col("start") + F.col("size") - 1
    pieces = held.withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / block), F.floor(last / block)))).withColumn(
        "words", F.least(last + 1, (F.col("block") + 1) * block) - F.greatest("start", F.col("block") * block))
    taken = (draw_slots(docs.sparkSession, sources.select("source_id", "quota"), slots, seed)
             .join(sources.select("source_id", "blocks"), "source_id")
             .withColumn("block", block_of(F.col("number"), F.col("blocks"), F.col("source_id"), seed))
             .groupBy("source_id", "block").agg(F.count(F.lit(1)).alias("times")))
    out = (pieces.join(taken, ["source_id", "block"], "left")
           .groupBy("source_id", "start", "_key", "size", "source_size", "target")
           .agg(F.sum(F.col("words") * F.coalesce("times", F.lit(0))).alias("taken")))
    columns = [F.col("_key").alias(key), "size", "source_size", "target", "taken"]
    return out.select(*columns).unionByName(none.withColumn("taken", F.lit(0).cast("long")).select(*columns))


def mixed_documents(docs: DataFrame, key: str = "doc_id", seed: int = 17, **options) -> DataFrame:
    """The mix as whole documents, with all columns of ``docs``.

    A document comes as many times as the mix takes its words on average,
    rounded up or down by a hash of its key so that sources keep their targets.
    Repeated rows of one key are copied alike.
    """
    share = F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1_000_003)) / 1_000_003
    copies = (mix(docs, key=key, seed=seed, **options).where("taken > 0")
              .groupBy(F.col(key).alias("_mixed")).agg((F.sum("taken") / F.sum("size")).alias("_times")))
    joined = docs.join(copies, docs[key].eqNullSafe(copies["_mixed"]))
    times = F.floor(F.col("_times") + share).cast("int")
    return (joined.withColumn("_copy", F.explode(F.when(times > 0, F.sequence(F.lit(1), times)))).select(*docs.columns))
