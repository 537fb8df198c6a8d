"""Mix sources to target weights by Pareto order sampling.

Each source gets a share of the mix by its weight, up to a number of passes over its
texts. A document's expected number of copies is its source's share over the source's
size. Whole copies are certain. The remaining fraction gives the source's inclusion odds, which a
document shares in by the inverse root of its length: a long text costs more of the mix, and is
drawn less often than a short one. Documents are ranked by the odds of a random number over their
inclusion odds, and the lowest ranks are taken until the source has its words. Everything is a
DataFrame expression.

The cut-off rank of a source is found digit by digit from sums per digit, so a source
with a third of all documents is never sorted or gathered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from lamina.llm.work import stored

#: Weights of the sources in the order of their names, repeated as often as needed.
WEIGHTS = (5, 2, 1)
#: Size of the mix as a share of all sizes, and most passes over one source.
MIX_SHARE = 1.5
MOST_PASSES = 2
#: Ranks are whole numbers of so many digits to base 2**16.
_DIGITS = 3
#: Searches for documents that fit into what a source has left.
_SEARCHES = 2

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str = "text") -> Column:
    """Number of words; a null text has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, share: float = MIX_SHARE,
                   most_passes: float = MOST_PASSES) -> DataFrame:
    """Words that the mix takes from each source.

    ``sizes`` has source and source_size, one row per source. Adds ``place`` (from 0, by
    code points, null last) and ``target``. Shares follow the weights; what a source can't
    take within ``most_passes`` goes to the others by weight. Filling the sources in
    the order in which they become full gives the same shares in one pass.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    placed = sizes.select("source", "source_size", (F.row_number().over(by_name) - 1).alias("place"))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights) + 1).cast("int"))
    placed = placed.select("*", weight.alias("weight"), (F.col("source_size") * most_passes).alias("most"))
    filling = Window.orderBy(F.col("most") / F.col("weight"), "place")
    everyone = Window.partitionBy()
    level = placed.select(
        "*", (F.sum("source_size").over(everyone) * share
              - (F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, 0)) - F.col("most"))).alias("left"),
        F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing)).alias("weights"))
    # Words per unit of weight once all fuller sources are full: the first that fits holds for the rest.
    fits = F.when(F.col("left") / F.col("weights") <= F.col("most") / F.col("weight"), F.col("left") / F.col("weights"))
    return level.select("source", "source_size", "place", "most", "weight",
                        F.first(fits, ignorenulls=True).over(
                            filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("level")) \
        .select("source", "source_size", "place",
                F.least("most", F.coalesce(F.col("level") * F.col("weight"), "most")).alias("target"))


def _ranked(rows: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """Add each row's certain copies and, for the copy that is drawn, its rank.

    ``rows`` has doc_id, source and size. Extra columns stay.
    """
    part = F.col("passes") - F.floor("passes")
    inclusion = part / (1 - part) / F.sqrt("size")
    chance = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) / float(2**53)
    odds = chance / (1 - chance) / inclusion
    most = 1 << (16 * _DIGITS)
    own = sources.withColumnRenamed("source", "_source")
    return rows.join(own, F.col("source").eqNullSafe(F.col("_source"))).drop("_source").select(
        "*", F.floor("passes").alias("certain"),
        F.when((part > 0) & (F.col("size") > 0),
               F.least((odds / (1 + odds) * float(most)).cast("long"), F.lit(most - 1))).alias("rank"))


def _cut_offs(ranked: DataFrame, rooms: DataFrame) -> DataFrame:
    """Per source, the rank below which documents fit into its ``room``, and the room that is ``left``.

    Documents longer than the whole room are passed over.
    """
    cut = rooms.select("place", F.lit(0).cast("long").alias("start"), "room", F.col("room").alias("longest"))
    running = Window.partitionBy("place").orderBy("digit")
    for k in range(_DIGITS):
        width = 1 << (16 * (_DIGITS - 1 - k))
        digit = F.floor((F.col("rank") - F.col("start")) / width)
        bins = (ranked.select("place", "rank", "size").join(cut, "place")
                .where((F.col("size") <= F.col("longest")) & (F.col("rank") >= F.col("start"))
                       & (F.col("rank") < F.col("start") + (width << 16)))
                .groupBy("place", "start", "room", "longest", digit.alias("digit")).agg(F.sum("size").alias("words"))
                .withColumn("before", F.sum("words").over(running) - F.col("words")))
        # The last digit whose start still has room; ranks below it are taken.
        cut = stored(bins.where(F.col("before") <= F.col("room")).groupBy("place", "longest").agg(
            F.max(F.struct("digit", (F.col("start") + F.col("digit") * width).alias("start"),
                           (F.col("room") - F.col("before")).alias("room"))).alias("cut"))
            .select("place", "longest", "cut.start", "cut.room"), "mix-cuts")
    return rooms.join(cut.select("place", F.col("start").alias("below"), F.col("room").alias("left")), "place", "left") \
        .select("place", F.col("room").alias("longest"), F.coalesce("below", F.lit(0)).alias("below"),
                F.coalesce("left", "room").alias("left"))


def _drawn() -> Column:
    """Whether a ranked row is in its source's sample."""
    below = F.exists("cuts", lambda c: (F.col("rank") < c["below"]) & (F.col("size") <= c["longest"]))
    return F.coalesce(below, F.lit(False))


def source_plan(docs: DataFrame, weights: tuple = WEIGHTS, share: float = MIX_SHARE, most_passes: float = MOST_PASSES,
                seed: int = 0) -> DataFrame:
    """What decides about every document: one row per source with its target and the cut-off ranks of its sample.

    The first cut-off stops at a document that no longer fits. Others search the later documents that do, and
    at last the one document is added that brings the source closest to its target, if any does.
    """
    sized = stored(docs.select("doc_id", "source", word_count().alias("size")), "mix-sizes")
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most_passes)
    passes = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = stored(targets.withColumns({"passes": passes, "cuts": F.array().cast("array<struct<below: bigint, longest: double>>")}),
                  "mix-targets")
    rooms = plan.select("place", (F.col("target") - F.floor("passes") * F.col("source_size")).alias("room"))
    for _ in range(_SEARCHES):
        rest = _ranked(sized, plan, seed).where(F.col("rank").isNotNull() & ~_drawn())
        found = stored(_cut_offs(rest, rooms), "mix-rooms")
        plan = stored(plan.join(found, "place").select(
            *[c for c in plan.columns if c != "cuts"],
            F.array_append("cuts", F.struct("below", "longest")).alias("cuts")), "mix-plan")
        rooms = found.select("place", F.col("left").alias("room"))
    rest = _ranked(sized, plan, seed).where(F.col("rank").isNotNull() & ~_drawn()).join(rooms, "place")
    last = (rest.groupBy("place", "room", "doc_id", "size").agg(F.sum("size").alias("words"))
            .where(F.abs(F.col("words") - F.col("room")) < F.col("room"))
            .groupBy("place").agg(F.min(F.struct(F.abs(F.col("words") - F.col("room")), "doc_id", "size")).alias("last"))
            .select("place", F.struct("last.doc_id", "last.size").alias("last")))
    return stored(plan.join(last, "place", "left"), "mix-plan")


def with_copies(rows: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """Add ``copies``, ``source_size`` and ``target`` to rows with doc_id, source and size; other columns stay."""
    last = F.col("last").isNotNull() & F.col("rank").isNotNull() & F.col("doc_id").eqNullSafe(F.col("last.doc_id")) \
        & (F.col("size") == F.col("last.size"))
    drawn = _drawn() | F.coalesce(last, F.lit(False))
    copies = F.when(F.col("size") > 0, F.col("certain") + drawn.cast("int")).otherwise(0).cast("int")
    return _ranked(rows, plan, seed).select(*rows.columns, "source_size", "target", copies.alias("copies"))


def mix_sources(docs: DataFrame, weights: tuple = WEIGHTS, share: float = MIX_SHARE, most_passes: int = MOST_PASSES,
                seed: int = 0) -> DataFrame:
    """Decide how many copies of each document the mix holds.

    Returns doc_id, source, size (words), source_size, target and ``copies``, one row per
    input row. Null and empty texts have no words and no copies. Documents without a source are a
    source of their own. The choice depends on doc_id, size and ``seed`` only, so reruns agree and
    repeated rows share their fate. A source's words come as close to its target as single documents allow.
    """
    plan = source_plan(docs, weights, share, most_passes, seed)
    return with_copies(docs.select("doc_id", "source", word_count().alias("size")), plan, seed)


def mixed_documents(docs: DataFrame, seed: int = 0, **options) -> DataFrame:
    """The mix itself: every document as often as the mix holds it, columns unchanged."""
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "source", word_count().alias("size"))
    copies = with_copies(rows, source_plan(docs, seed=seed, **options), seed).where("copies > 0")
    return copies.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that the mix takes from every document, beside its source's size and target."""
    mix = mix_sources(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source")
