"""Mix document sources to target weights that change over the course of training."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taplist.llm.common import read, stored
from taplist.operators.paging import rank_rows

WEIGHTS = (5, 2, 1)
BUDGET = 1.5  # words of the mix for each word of the corpus
REPEATS = 2  # a source is read this many times at most
# How strongly the sources of each weight are drawn from the start to the end of training, at even steps.
SCHEDULES = ((1.5, 1.0, 0.5), (1.0, 1.0, 1.0), (0.5, 1.0, 1.5))
_BUCKET_ROWS = 4096  # documents of all sources for each bucket of the order
_LEAST_BITS = 10  # small corpora have this many buckets too, as a power of two, so that all tasks get some


def word_count(text: Column) -> Column:
    """Words between ASCII white space; none in a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, budget: float = BUDGET, repeats: int = REPEATS) -> DataFrame:
    """``source, source_size, turn, target`` from ``source, source_size``.

    Sources in the order of their names (null last) take ``weights`` in turn
    and share ``budget`` times all words.  No target exceeds ``repeats`` times
    its source; what is cut off goes to the others by weight.
    """
    turn = ((F.col("rank") - 1) % len(weights)).cast("int")
    ranked = rank_rows(sizes, [F.col("source").asc_nulls_last()], total_col=None).withColumn("turn", turn)
    ranked = stored(ranked.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), F.col("turn") + 1)).drop("rank"), "sources")
    most, share = F.col("source_size") * repeats, F.lit(0.0)
    rate = 0.0
    while True:  # each pass settles the sources that the present rate fills
        share = F.col("weight") * F.lit(rate)
        full = share > most
        sums = ranked.agg(F.sum("source_size").alias("all"), F.sum(F.when(full, most)).alias("full"), F.sum(F.when(~full, F.col("weight"))).alias("open")).first()
        new = ((sums["all"] or 0) * budget - (sums["full"] or 0)) / sums["open"] if sums["open"] else rate
        if new <= rate * (1 + 1e-12):
            break
        rate = new
    return ranked.select("source", "source_size", "turn", F.least(share, most.cast("double")).alias("target"))


def training_time(done: Column, turn: Column, schedules: Sequence[Sequence[float]] = SCHEDULES) -> Column:
    """When, from 0 to 1, a source has given the fraction ``done`` of its words.

    A schedule is linear between its steps.  Its integral is the source's
    cumulative demand, which is quadratic between steps and is solved for the time.
    """
    curves = []
    for schedule in schedules:
        width = 1 / (len(schedule) - 1)
        areas = [width * (a + b) / 2 for a, b in zip(schedule, schedule[1:])]
        before = [0.0, *accumulate(areas)]
        curves.append(F.array(*(F.struct(F.lit(before[k] / before[-1]).alias("before"), F.lit(k * width).alias("start"),
                                         F.lit(schedule[k] / before[-1]).alias("a"), F.lit((schedule[k + 1] - schedule[k]) / width / before[-1]).alias("slope"))
                                for k in range(len(areas)))))
    step = F.element_at(F.filter(F.element_at(F.array(*curves), turn + 1), lambda s: s["before"] <= done), -1)
    rest = done - step["before"]
    root = F.sqrt(F.greatest(step["a"] * step["a"] + 2 * step["slope"] * rest, F.lit(0.0)))
    return step["start"] + F.when(rest > 0, 2 * rest / (step["a"] + root)).otherwise(0.0)


def mix_sources(docs: DataFrame, weights: Sequence[int] = WEIGHTS, budget: float = BUDGET, repeats: int = REPEATS,
                schedules: Sequence[Sequence[float]] = SCHEDULES) -> DataFrame:
    """Every row of ``docs`` (as ``row``) with what the mix takes of it.

    A source's documents follow each other in a fixed pseudo-random order, again
    from the start when it is used up, until its target is reached.
    Added are ``size`` and ``source_size`` in words, ``target``, ``taken`` (words
    taken, repeats counted), ``copies`` (``taken`` in whole documents) and
    ``positions``: when in training each copy is due, from 0 to 1.  Null texts have no
    words, null is a source of its own, and repeated rows are separate documents.

    The order is cut into buckets by hash, the more the larger the corpus. So a source that holds most of the
    corpus still spreads over many tasks, and no bucket grows with it.
    """
    bits = max(_LEAST_BITS, (docs.count() // _BUCKET_ROWS).bit_length())
    rows = docs.select(F.struct("*").alias("row"), docs["doc_id"].alias("_id"), docs["source"].alias("source"), word_count(docs["text"]).alias("size"))
    order = F.xxhash64("_id", F.lit("mix"))
    rows = rows.withColumn("place", order).withColumn("bucket", F.shiftrightunsigned("place", 64 - bits))
    buckets = stored(rows.groupBy("source", "bucket").agg(F.sum("size").alias("words")), "source-buckets")
    targets = stored(source_targets(buckets.groupBy("source").agg(F.sum("words").alias("source_size")), weights, budget, repeats), "targets")
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = buckets.withColumn("start", F.coalesce(F.sum("words").over(before), F.lit(0).cast("long")))
    starts = starts.join(targets, starts["source"].eqNullSafe(targets["source"])).select(
        starts["source"].alias("_source"), F.col("bucket").alias("_bucket"), "start", "source_size", "turn", "target")
    within = Window.partitionBy("source", "bucket").orderBy("place", "_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("ahead", F.coalesce(F.sum("size").over(within), F.lit(0).cast("long")))
    starts = stored(starts, "bucket-starts")
    rows = rows.join(starts, rows["source"].eqNullSafe(starts["_source"]) & (rows["bucket"] == starts["_bucket"]))
    begin, words = F.col("start") + F.col("ahead"), F.round("target").cast("long")
    passes = F.sequence(F.lit(0), F.lit(repeats - 1))
    left = lambda k: words - k * F.col("source_size") - begin  # what the target still lacks when a pass comes to this document
    part = lambda k: F.least(F.greatest(left(k), F.lit(0).cast("long")), F.col("size"))
    taken = F.aggregate(passes, F.lit(0).cast("long"), lambda n, k: n + part(k))
    whole = F.filter(passes, lambda k: (left(k) > 0) & (2 * left(k) >= F.col("size")))
    due = lambda k: training_time(F.least((begin + k * F.col("source_size")) / F.greatest("target", F.lit(1.0)), F.lit(1.0)), F.col("turn"), schedules)
    return rows.select("row", "size", "source_size", "target", taken.alias("taken"), F.size(whole).alias("copies"), F.transform(whole, due).alias("positions"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The share of every document in the training mix, in the order in which training first reads it (documents left out come last)."""
    docs = read(spark, folder, "documents").select("doc_id", "source", "text")
    mixed = mix_sources(docs)
    first = F.try_element_at("positions", F.lit(1))
    return mixed.select("row.doc_id", "size", "source_size", "target", "taken", "copies", first.alias("position")).orderBy(F.col("position").asc_nulls_last(), "doc_id")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The training mix itself: each document as often as the mix takes it, in training order, with its columns as they are."""
    copies = mix_sources(docs).select("row", F.explode("positions").alias("position"))
    return copies.orderBy("position", F.xxhash64("row.doc_id")).select("row.*")
