"""Consistent hashing with bounded loads.

Every shard owns many points on a ring; a row belongs to the shard of the next point
clockwise of its key's hash. A shard takes no more rows than its share, so rows that
meet a full shard go on clockwise to the next one. The ring is cut into equal arcs,
whose rows meet the shards in the same order: filling is settled on the row counts
of the arcs, and each row then finds its place by its rank in the arc. Only
DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Equal arcs of the ring, each ranked by a task of its own, and points of each shard.
ARCS = 4096
POINTS = 64

#: The ring has 2**31 positions.
RING_BITS = 31
ARC_WIDTH = (1 << RING_BITS) // ARCS

#: Shards tried between two looks at whether any row is still without one.
TRIES = 8


def _position(*key: Column | str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*key), 64 - RING_BITS)


def arc_of(key: str) -> Column:
    """Arc of the ring that a key falls into."""
    return F.floor(_position(key) / ARC_WIDTH)


def shards_clockwise(arc: Column, shards: int) -> Column:
    """All shards in the order in which the rows of an arc meet them."""
    def distance(shard: Column) -> Column:
        points = F.transform(F.sequence(F.lit(0), F.lit(POINTS - 1)), lambda point: F.pmod(
            _position(shard, point) - arc * ARC_WIDTH, F.lit(1 << RING_BITS)))
        return F.struct(F.array_min(points).alias("distance"), shard.alias("shard"))

    met = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), distance)
    return F.transform(F.array_sort(met), lambda entry: entry["shard"])


def fill(spark: SparkSession, counts: DataFrame, shards: int, slack: float) -> DataFrame:
    """Spread the rows of each arc over the shards it meets.

    ``counts`` has ``arc`` and ``rows``. Returns ``arc`` and ``taken``, an array of
    (shard, rows) in clockwise order. At most ARCS rows are handled, in one task.
    """
    total = counts.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]
    number = F.col("id").cast("int")
    share = (F.lit(total // shards) + (number < total % shards).cast("long") if not slack
             else F.ceil(F.lit(total * (1 + slack) / shards)))
    nothing = F.array().cast("array<struct<shard:int,rows:bigint>>")
    free = spark.range(shards).select(
        F.lit(None).cast("long").alias("arc"), F.array(number).alias("met"),
        F.lit(0).cast("long").alias("left"), nothing.alias("taken"), share.alias("free"))
    state = counts.select("arc", shards_clockwise(F.col("arc"), shards).alias("met"),
                          F.col("rows").alias("left"), nothing.alias("taken"),
                          F.lit(None).cast("long").alias("free")).unionByName(free).coalesce(1).checkpoint()
    for tried in range(shards):
        # A shard's own row carries its free places into the window of those who meet it.
        shard = F.when(F.col("arc").isNull(), F.col("met")[0]).otherwise(F.col("met")[tried])
        here = Window.partitionBy("shard")
        earlier = here.orderBy("arc").rowsBetween(Window.unboundedPreceding, -1)
        places = F.max("free").over(here) - F.coalesce(F.sum("left").over(earlier), F.lit(0))
        state = (state.withColumn("shard", shard)
                 .withColumn("rows", F.greatest(F.lit(0), F.least("left", places)))
                 .withColumn("free", F.greatest(F.lit(0), F.col("free") - F.sum("left").over(here)))
                 .select("arc", "met", (F.col("left") - F.col("rows")).alias("left"),
                         F.when(F.col("rows") > 0, F.array_append("taken", F.struct("shard", "rows")))
                         .otherwise(F.col("taken")).alias("taken"), "free"))
        if tried % TRIES == TRIES - 1 and tried + 1 < shards:
            state = state.checkpoint()
            if not state.agg(F.sum("left")).first()[0]:
                break
    return state.where("arc is not null").select("arc", "taken")


def assign_shards(rows: DataFrame, shards: int, key: str = "doc_id", slack: float = 0.0) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    With no ``slack`` the shards' row counts are at most one apart; with slack s none
    exceeds (1 + s) times the mean, and fewer rows leave their first shard. Equal keys
    lie together on the ring and are split like others where a shard is full. A null
    key is a key. Columns named ``shard`` or ``slot`` are replaced.
    """
    rows = rows.drop("shard", "slot")
    counts = rows.groupBy(arc_of(key).alias("arc")).agg(F.count("*").alias("rows"))
    taken = fill(rows.sparkSession, counts, shards, slack)

    clockwise = Window.partitionBy("arc").orderBy("turn").rowsBetween(Window.unboundedPreceding, -1)
    in_shard = Window.partitionBy("shard").orderBy("arc").rowsBetween(Window.unboundedPreceding, -1)
    places = (taken.select("arc", F.posexplode("taken").alias("turn", "part")).select("arc", "turn", "part.*")
              .withColumn("first", F.coalesce(F.sum("rows").over(clockwise), F.lit(0)))
              .withColumn("slot", F.coalesce(F.sum("rows").over(in_shard), F.lit(0)))
              .groupBy("arc").agg(F.array_sort(F.collect_list(
                  F.struct("first", "shard", "slot"))).alias("_places")))

    ranked = rows.withColumn("_arc", arc_of(key)).withColumn(
        "_rank", F.row_number().over(Window.partitionBy("_arc").orderBy(key)) - 1)
    place = F.element_at(F.filter("_places", lambda part: part["first"] <= F.col("_rank")), -1)
    # At most one row for each arc is broadcast.
    return (ranked.join(F.broadcast(places.withColumnRenamed("arc", "_arc")), "_arc")
            .withColumn("_place", place)
            .select(*rows.columns, F.col("_place.shard").alias("shard"),
                    (F.col("_place.slot") + F.col("_rank") - F.col("_place.first")).alias("slot")))
