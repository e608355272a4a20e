"""Mix sources to target weights with Pareto order sampling.

A source's target says how often its average document goes into the mix. Every
document first gets its certain whole copies (the whole part of its expected
number); one more copy goes to a sample of fixed size in words. The sample takes
documents in the order of ``odds(u) / odds(p)``, with u a uniform number hashed
from doc_id and p the fraction that is left of the expected number. A document that is
larger than the words still missing is passed over, and the order goes on to its end. One
last document may exceed the target if that brings the source closer to it.

No window holds a source's documents: they are first summed over narrow bins of
their order, and only the bin in which a document doesn't fit is ordered by document.

Null or white-space texts have size 0 and add nothing. A null source is a source
of its own. Rows with equal doc_id are ranked alike and chosen together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearth.llm.staging import staged

WEIGHTS = (5.0, 2.0, 1.0)
MOST_COPIES = 3
_BINS_PER_UNIT = 1024


def word_count(text: Column) -> Column:
    """Words separated by space or ``\\t\\n\\v\\f\\r``; 0 for null."""
    # With every word cut to one mark and every gap removed, the length is the count.
    marks = F.regexp_replace(F.coalesce(text, F.lit("")), r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*", "x")
    return F.length(F.ltrim(F.translate(marks, "\t\n\u000b\f\r", "     "))).cast("long")


def source_targets(sized: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """One row per source: source, source_size, target.

    Sources in the order of their names, null last, take ``weights`` in turn and
    share the sum of all sizes by weight. No target exceeds ``most`` times its
    source's size; what that leaves goes to the other sources by weight.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place - 1) % len(weights) + 1)
    limit = F.col("source_size") * F.lit(float(most))
    # Sources reach their limit in the order of limit / weight as the common level rises.
    rising = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy(F.lit(0))
    filled = F.coalesce(F.sum("limit").over(rising.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(rising.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(everything)
    return (
        totals.withColumn("weight", weight)
        .withColumn("limit", limit)
        .withColumn("full", F.col("limit") <= F.col("weight") * (total - filled) / open_weight)
        .withColumn("rest", total - F.sum(F.when(F.col("full"), F.col("limit")).otherwise(0.0)).over(everything))
        .withColumn("open", F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything))
        .select(
            "source",
            "source_size",
            F.when(F.col("full"), F.col("limit"))
            .otherwise(F.least(F.col("limit"), F.col("weight") * F.col("rest") / F.col("open")))
            .alias("target"),
        )
    )


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST_COPIES, seed: int = 17
) -> DataFrame:
    """How often each document goes into the mix.

    Takes doc_id, text, source and, if present, ``merit``: a positive number by
    which a document's expected copies exceed its source's average (null: 1).
    Returns doc_id, source, size, source_size, target, copies.
    """
    merit = F.coalesce(F.col("merit").try_cast("double"), F.lit(1.0)) if "merit" in docs.columns else F.lit(1.0)
    sized = staged(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), merit.alias("merit")), "mix-sizes")
    targets = source_targets(sized, weights, most)
    merits = sized.groupBy("source").agg(F.sum(F.col("merit") * F.col("size")).alias("merit_size"))
    plan = staged(targets.join(merits, targets.source.eqNullSafe(merits.source)).drop(merits.source), "mix-targets")

    expected = F.least(F.lit(float(most)), F.col("merit") * F.try_divide("target", "merit_size"))
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) + 0.5) / float(1 << 53)
    part = F.greatest(F.col("expected") - F.col("certain"), F.lit(1e-12))
    order = F.ln(uniform / (1 - uniform)) - F.ln(part / (1 - part))
    ranked = (
        sized.join(plan, sized.source.eqNullSafe(plan.source))
        .drop(plan.source)
        .withColumn("expected", F.coalesce(expected, F.lit(0.0)))
        .withColumn("certain", F.floor("expected"))
        .withColumn("key", F.struct(order.alias("order"), F.col("doc_id")))
        .withColumn("bin", F.floor(order * _BINS_PER_UNIT))
    )

    # A copy beyond the certain ones exists only below the limit.
    able = ranked.where((F.col("certain") < most) & (F.col("size") > 0))
    certain = ranked.groupBy("source").agg(
        (F.first("target") - F.sum(F.col("certain") * F.col("size"))).alias("wanted")
    )
    # Each round takes documents up to the first that doesn't fit, and the next goes on behind it.
    key_type = ranked.schema["key"].dataType.simpleString()
    cut = certain.select(
        F.col("source").alias("own"), F.col("wanted").alias("gap"), F.lit(None).cast(key_type).alias("stop"),
        F.array().cast(f"array<struct<after:{key_type},before:{key_type},most:double>>").alias("ranges"),
    )
    while True:
        cut = staged(_taken_in_order(able, staged(cut, "mix-cuts")), "mix-cuts")
        if cut.where("stop IS NOT NULL AND gap >= 1").isEmpty():
            break

    def within(taken: Column) -> Column:
        past = taken.after.isNull() | (F.col("key") > taken.after)
        return past & (taken.before.isNull() | (F.col("key") < taken.before)) & (F.col("size") <= taken.most)

    able_too = (F.col("certain") < most) & (F.col("size") > 0)
    sampled = ranked.join(cut, F.col("source").eqNullSafe(F.col("own")), "left").withColumn(
        "chosen", F.coalesce(able_too & F.exists("ranges", within), F.lit(False))
    )
    miss = F.abs(F.col("size") - F.col("gap"))
    nearest = staged(
        sampled.where(~F.col("chosen") & able_too & (miss < F.col("gap")))
        .groupBy(F.col("source").alias("of")).agg(F.min(F.struct(miss.alias("miss"), F.col("key"))).alias("last")),
        "mix-last",
    )
    chosen = F.col("chosen") | F.coalesce(F.col("key") == F.col("last.key"), F.lit(False))
    return sampled.join(nearest, F.col("source").eqNullSafe(F.col("of")), "left").select(
        "doc_id", "source", "size", "source_size", "target",
        (F.col("certain") + F.when(chosen, 1).otherwise(0)).cast("int").alias("copies"),
    )


def _taken_in_order(able: DataFrame, cut: DataFrame) -> DataFrame:
    """Take each source's documents behind ``stop`` that fit, up to the first that no longer does.

    ``cut`` has one row per source: own, gap (words still missing), stop and ranges (what
    has been taken so far: keys between two others, of documents up to a size).
    """
    behind = F.col("stop").isNull() | (F.col("key") > F.col("stop"))
    fitting = able.join(cut, F.col("source").eqNullSafe(F.col("own"))).where(behind & (F.col("size") <= F.col("gap")))
    bins = fitting.groupBy("own", "gap", "bin").agg(F.sum("size").alias("size"))
    bins = bins.withColumn("up_to", F.sum("size").over(Window.partitionBy("own").orderBy("bin")))
    full = F.col("up_to") > F.col("gap")
    ends = staged(
        bins.groupBy(F.col("own").alias("of")).agg(
            F.coalesce(F.max(F.when(~full, F.col("up_to"))), F.lit(0)).alias("before"), F.min(F.when(full, F.col("bin"))).alias("last_bin")
        ),
        "mix-ends",
    )
    # Rows with equal keys are summed together, so they are taken or passed over together.
    up_to = F.col("before") + F.sum("size").over(Window.partitionBy("own").orderBy("key"))
    last = (
        fitting.join(ends, F.col("own").eqNullSafe(F.col("of")) & (F.col("bin") == F.col("last_bin")))
        .withColumn("up_to", up_to)
        .groupBy(F.col("own").alias("at"))
        .agg(F.max(F.when(~full, F.col("up_to"))).alias("reached"), F.min(F.when(full, F.col("key"))).alias("next"))
    )
    taken = F.struct(F.col("stop").alias("after"), F.col("next").alias("before"), F.col("gap").cast("double").alias("most"))
    return (
        cut.join(ends, F.col("own").eqNullSafe(F.col("of")), "left")
        .join(last, F.col("own").eqNullSafe(F.col("at")), "left")
        .select(
            "own", (F.col("gap") - F.coalesce("reached", "before", F.lit(0))).alias("gap"), F.col("next").alias("stop"),
            # Where nothing fits any more, nothing is taken.
            F.when(F.col("of").isNull() & F.col("before").isNull(), F.col("ranges")).otherwise(F.array_append("ranges", taken)).alias("ranges"),
        )
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each document's row as often as it goes in, other columns kept."""
    copies = mix_sources(docs, **options).where("copies > 0").select(F.col("doc_id").alias("of"), "copies")
    # Equal rows get equal numbers, so one of them speaks for all.
    copies = copies.groupBy("of").agg(F.max("copies").alias("copies"))
    # As one value, a row can't clash with the names used here.
    rows = docs.select(F.struct("*").alias("row"))
    return (
        rows.join(copies, F.col("row.doc_id").eqNullSafe(F.col("of")))
        .select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))))
        .select("row.*")
    )


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words the mix takes of each document: doc_id, size, source_size, target, taken, copies."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return mix_sources(docs.select("doc_id", "text", "source")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"
    )
