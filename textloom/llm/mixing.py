"""Mixing sources to target weights.

Every document has a fixed place in a hash order of its source.  A source's
target is met by taking all documents below a threshold, so a smaller target
always takes a subset of a larger one.  The threshold is found without
sorting: sizes are summed by source and hash bucket, the running sum shows
the bucket where the target is met, and only the documents of that bucket
are summed again by finer buckets.  All of it is aggregates and joins of
Spark's own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textloom.llm.common import WORD, text_or_empty
from textloom.session import checkpoint_dir

# Each level divides a bucket into 2^12; three levels tell 7 * 10^10 places apart.
BUCKET_BITS = 12
LEVELS = 3
PLACE_BITS = BUCKET_BITS * LEVELS
BROADCAST_SOURCES = 50_000


def source_targets(sizes: DataFrame, weights: list[float], total_share: float, most_repeats: float) -> DataFrame:
    """How many words each source shall give.

    ``sizes`` has one row per source: ``source, source_size``.  The sources in
    code point order (NULL last) get ``weights``, repeating, and share
    ``total_share`` of all words by weight.  No target exceeds ``most_repeats``
    times its source; what is over goes to the others by weight.

    The water level L with sum(min(weight * L, cap)) = total follows from
    running sums over the sources by cap / weight: sources below the level
    are filled to the cap, the others share the rest.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (place % len(weights) + 1).cast("int"))
    rows = sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * float(most_repeats))
    by_level = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    rows = rows.withColumns(
        {
            "full": F.coalesce(F.sum("cap").over(before), F.lit(0.0)),
            "open": F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)),
            "total": F.sum("source_size").over(everything) * float(total_share),
        }
    )
    # the level if exactly the sources before this one were full; the first row that stays below its cap is right
    level = (F.col("total") - F.col("full")) / F.col("open")
    fitting = F.when(F.col("weight") * level <= F.col("cap"), level)
    whole = by_level.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = rows.withColumn("level", F.first(fitting, ignorenulls=True).over(whole))
    target = F.least("cap", F.coalesce(F.col("weight") * F.col("level"), F.col("cap")))
    return rows.select("source", "source_size", target.alias("target"))


def with_sources(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """``rows`` joined with a checkpointed table of one row per source.

    A source may hold a third of all rows, so up to ``BROADCAST_SOURCES``
    sources (some megabytes) are sent to the rows; more are joined by a
    shuffle, in which adaptive execution splits hot sources.
    """
    small = sources.count() <= BROADCAST_SOURCES
    own = sources.withColumnRenamed("source", "_source")
    joined = rows.join(F.broadcast(own) if small else own, F.col("source").eqNullSafe(F.col("_source")))
    return joined.drop("_source")


def _thresholds(places: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: how often all of it is taken, and below which place once more."""
    # a source without words has nothing to take
    full = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    state = targets.withColumn("rounds", full.cast("long")).withColumns(
        {"need": F.col("target") - F.col("rounds") * F.col("source_size"), "bucket": F.lit(0).cast("long")}
    )
    for level in range(1, LEVELS + 1):
        outer, inner = BUCKET_BITS * (LEVELS - level + 1), BUCKET_BITS * (LEVELS - level)
        state = state.checkpoint()
        inside = with_sources(places, state.select("source", "bucket")).where(
            F.shiftright("place", outer) == F.col("bucket")
        )
        sums = inside.groupBy("source", F.shiftright("place", inner).alias("bucket")).agg(F.sum("size").alias("words"))
        # at most 2^BUCKET_BITS rows per source
        upto = Window.partitionBy("source").orderBy("bucket")
        sums = sums.withColumn("upto", F.sum("words").over(upto))
        sums = with_sources(sums, state.drop("bucket", "words")).where(F.col("upto") >= F.col("need"))
        first = F.min_by(F.struct("bucket", "words", "upto"), "bucket").alias("at")
        found = sums.groupBy("source", "source_size", "target", "rounds", "need").agg(first)
        state = found.select(
            "source", "source_size", "target", "rounds",
            (F.col("need") - F.col("at.upto") + F.col("at.words")).alias("need"),
            F.col("at.bucket").alias("bucket"), F.col("at.words").alias("words"),
        )
    # the last bucket is one place: it joins if that comes nearer to the target
    end = F.col("bucket") + F.when(F.col("need") * 2 >= F.col("words"), 1).otherwise(0)
    return state.select("source", "source_size", "target", "rounds", end.alias("below")).checkpoint()


def mix_sources(
    docs: DataFrame,
    weights: list[float],
    total_share: float = 1.0,
    most_repeats: float = 2.0,
    text: str = "text",
) -> DataFrame:
    """Say how often each document enters a mix with given source weights.

    Sizes are word counts; :func:`source_targets` sets the targets.  Adds
    ``size, source_size, target, copies, taken`` to every row of ``docs``:
    the document's words, its source's words and target, how often the
    document is taken, and the words that gives.  A NULL source is a source;
    a NULL text has no words; rows with equal ``doc_id`` share their place and
    are taken together; an empty table gives no rows.  The place depends on
    the id alone, so runs over the same rows agree.
    """
    checkpoint_dir(docs.sparkSession)
    added = ["size", "source_size", "target", "rounds", "below", "place", "copies", "taken", "_source"]
    own = docs.drop(*added).withColumns(
        {
            "size": F.regexp_count(text_or_empty(text), F.lit(WORD)).cast("long"),
            "place": F.xxhash64("doc_id").bitwiseAND(F.lit(2**PLACE_BITS - 1)),
        }
    )
    places = own.select("source", "place", "size").checkpoint()
    sizes = places.groupBy("source").agg(F.sum("size").alias("source_size"))
    thresholds = _thresholds(places, source_targets(sizes, weights, total_share, most_repeats))
    copies = F.col("rounds") + F.when(F.col("place") < F.col("below"), 1).otherwise(0)
    copies = F.least(copies, F.lit(int(most_repeats)))
    mixed = with_sources(own, thresholds).withColumn("copies", copies.cast("int"))
    return mixed.withColumn("taken", F.col("size") * F.col("copies")).drop("rounds", "below", "place")
