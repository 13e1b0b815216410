"""Resample sources to target weights by entropy balancing, using only DataFrame operations.

Each document gets a sampling rate: its expected number of copies in the mix. Among all rates that
meet every source's target word count within the repeat limit, those closest in relative entropy to
a uniform rate of 1 are ``min(max_repeats, exp(tilt * size))``, where a source's tilt is the
Lagrange multiplier of its constraint (Hainmueller, 2012). Newton's method finds the tilts on the
convex dual, whose Hessian is diagonal because sources are disjoint. Long documents affect word
counts most, so they are the first repeated when upsampling and the first dropped when downsampling.

Rates are rounded by Pareto order sampling (Rosén, 1997): each document gets a priority from a
seeded hash weighted by the fractional part of its rate, and is rounded up if that priority is below
the cutoff that brings its source closest to the target. The error is at most half of one document.

The Newton steps read a histogram of sizes rather than the documents. Only the table with one row
per source is ever sorted in a single task.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    exp,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    nanvl,
    nullifzero,
    regexp_count,
    row_number,
    shiftrightunsigned,
    signum,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from mixfacts.errors import ConvergenceError
from mixfacts.operators.joins import join_lookup, join_null_safe
from mixfacts.sources.scratch import stage

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Rates are solved to within a fraction of a word, as far as double precision allows.
_WORD_TOLERANCE, _RELATIVE_TOLERANCE = 0.01, 1e-13
_MAX_NEWTON_STEPS = 100
_QUEUE_BANDS = 2**14


@dataclass(frozen=True)
class Mixture:
    """A solved mix: the document ``sizes``, and each source's target, tilt and priority cutoff."""

    sizes: DataFrame
    sources: DataFrame
    max_repeats: int
    seed: int

    def plan(self) -> DataFrame:
        """Return each document's size, source size and target, rate, copies and words ``taken``."""
        df = join_lookup(self.sizes, self.sources, ["source"])
        rate = _sampling_rate(self.max_repeats).alias("rate")
        copies = self._copies().alias("copies")
        df = df.select(
            "doc_id", "source", "size", "source_size", "target", rate, copies
        )
        return df.withColumn("taken", col("size") * col("copies"))

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return each row of ``docs``, unchanged, as many times as the plan specifies."""
        df = docs.select(*_doc_size_columns(), struct("*").alias("document"))
        df = join_lookup(df, self.sources, ["source"], census=self.sizes)
        exploded_copies = explode(array_repeat(lit(True), self._copies()))
        return df.select("document", exploded_copies).select("document.*")

    def _copies(self) -> Column:
        rate = _sampling_rate(self.max_repeats)
        rounds_up = coalesce(
            _sampling_priority(rate, self.seed) < col("cut"), lit(False)
        )
        return floor(rate).cast("int") + rounds_up.cast("int")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    size_ratio: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> Mixture:
    """Allocate ``size_ratio`` times the total word count of ``text`` across sources by ``weight``.

    ``weights`` has the columns ``source`` and ``weight``. Null is a valid source, and sources
    without a positive weight are excluded. Targets are capped at ``max_repeats`` times the source
    size, with the excess redistributed by weight. Documents with null text or no words are never
    sampled. Rows with the same ``doc_id`` (including null) and size are rounded as one document.
    The result is independent of partitioning, and empty input gives an empty mix.
    """
    if size_ratio < 0 or max_repeats < 1:
        raise ValueError(
            "the share cannot be negative, and a document may be taken at least once"
        )
    sizes = stage(docs.select(*_doc_size_columns()))
    histogram = stage(sizes.groupBy("source", "size").agg(F.sum("size").alias("words")))
    sources = _compute_source_targets(histogram, weights, size_ratio, max_repeats)
    sources = _solve_tilts(histogram, sources, max_repeats)
    cutoffs = _compute_priority_cutoffs(sizes, sources, max_repeats, seed)
    sources = stage(join_null_safe(sources, cutoffs, ["source"], "left"))
    return Mixture(sizes, sources, max_repeats, seed)


def assign_weights_round_robin(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign the weights round-robin to the sources in code-point order, nulls last."""
    sources = docs.select(col("source").cast("string")).distinct()
    index = (row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1) % len(
        weights
    )
    return sources.withColumn("weight", get(lit(list(weights)), index))


def _doc_size_columns() -> tuple[Column, ...]:
    size = zeroifnull(
        regexp_count(col("text").cast("string"), lit(_WORD_PATTERN))
    ).cast("long")
    return col("doc_id"), col("source").cast("string"), size.alias("size")


def _sampling_rate(max_repeats: int) -> Column:
    capped_rate = least(exp(col("tilt") * col("size")), lit(max_repeats))
    return when(col("size") > 0, capped_rate).otherwise(0.0)


def _sampling_priority(rate: Column, seed: int) -> Column:
    """Return a priority from 0 to 1 that is below 0.5 with probability ``rate % 1``."""
    uniform = (shiftrightunsigned(xxhash64("doc_id", lit(seed)), 12) + 0.5) / 2**52
    fraction = rate % 1
    numerator = uniform * (1 - fraction)
    return when(fraction > 0, numerator / (numerator + fraction * (1 - uniform)))


def _compute_source_targets(
    histogram: DataFrame, weights: DataFrame, size_ratio: float, max_repeats: int
) -> DataFrame:
    """Return one row per source, with its ``target`` word count and range of document sizes."""
    size = nullifzero("size")
    sources = histogram.groupBy("source").agg(
        F.sum("words").alias("source_size"),
        F.min(size).alias("shortest"),
        F.max(size).alias("longest"),
        try_divide(_deterministic_sum(col("words") * size), F.sum("words")).alias(
            "typical"
        ),
    )
    weights_by_source = weights.groupBy(col("source").cast("string").alias("source"))
    weights = weights_by_source.agg(F.sum("weight").alias("weight"))
    sources = join_null_safe(sources, weights, ["source"], "left")
    weight = when(nanvl("weight", lit(0)) > 0, col("weight")).otherwise(0.0)
    cap = when(weight > 0, col("source_size") * max_repeats).otherwise(0)

    # Water-filling: sources reach their caps in this order. Assuming only the preceding sources are
    # capped gives a lower bound on the level (words per unit weight) that is exact for one source.
    fill_order = Window.orderBy(try_divide(cap, weight), "source")
    preceding = fill_order.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = fill_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    budget = size_ratio * F.sum("source_size").over(all_rows) - zeroifnull(
        F.sum(cap).over(preceding)
    )
    remaining_weight = F.sum(weight).over(all_rows) - zeroifnull(
        F.sum(weight).over(preceding)
    )
    sources = sources.withColumn("level", try_divide(budget, remaining_weight))
    return sources.withColumn(
        "target", least(cap, weight * F.max("level").over(all_rows))
    )


def _solve_tilts(
    histogram: DataFrame, sources: DataFrame, max_repeats: int
) -> DataFrame:
    """Solve for the tilts by bracketed Newton iteration, with one histogram aggregation a step."""
    target, tilt, low, high = map(col, ("target", "tilt", "low", "high"))
    log_ratio = log(try_divide(target, col("source_size")))
    bounds = log_ratio / col("shortest"), log_ratio / col("longest")
    initial_tilt = (
        when(target == 0, -math.inf)
        .when(target >= col("source_size") * max_repeats, math.inf)
        .otherwise(log_ratio / col("typical"))
        .alias("tilt")
    )
    bracket = least(*bounds).alias("low"), greatest(*bounds).alias("high")
    state = stage(
        sources.select("source", "source_size", target, initial_tilt, *bracket)
    )

    rate = _sampling_rate(max_repeats)
    expected_words = col("words") * rate
    curvature = when(rate < max_repeats, expected_words * col("size"))
    residual = _deterministic_sum(expected_words) - target
    derivatives = residual.alias("gradient"), _deterministic_sum(curvature).alias(
        "hessian"
    )
    gradient = col("gradient")
    converged = F.abs(gradient) <= _WORD_TOLERANCE + _RELATIVE_TOLERANCE * target
    newton_tilt = tilt - try_divide(gradient, col("hessian"))
    # Use the geometric mean: the bounds have the same sign and may be orders of magnitude apart.
    midpoint = signum(low) * sqrt(low * high)
    in_bracket = (low < newton_tilt) & (newton_tilt < high)
    next_tilt = when(converged, tilt).when(in_bracket, newton_tilt).otherwise(midpoint)
    next_bracket = {
        "low": when(gradient < 0, tilt).otherwise(low),
        "high": when(gradient > 0, tilt).otherwise(high),
    }
    for _ in range(_MAX_NEWTON_STEPS):
        evaluated = join_null_safe(histogram, state, ["source"]).groupBy(*state.columns)
        evaluated = stage(evaluated.agg(*derivatives))
        if evaluated.filter(~converged).isEmpty():
            return evaluated.select("source", "source_size", target, tilt)
        state = (
            evaluated.withColumns(next_bracket)
            .withColumn("tilt", next_tilt)
            .select(*state.columns)
        )
    raise ConvergenceError(
        f"the tilts of the mix did not settle in {_MAX_NEWTON_STEPS} steps"
    )


def _compute_priority_cutoffs(
    sizes: DataFrame, sources: DataFrame, max_repeats: int, seed: int
) -> DataFrame:
    """Return each source's priority cutoff, below which sampling rates are rounded up.

    Word counts are aggregated into narrow priority bands, so only the documents in the band that
    contains the cutoff need sorting.
    """
    rate = _sampling_rate(max_repeats)
    size = col("size")
    words = col("words")
    band = col("band")
    docs = join_lookup(sizes, sources, ["source"]).withColumn(
        "place", _sampling_priority(rate, seed)
    )
    docs = docs.withColumn("band", floor(col("place") * _QUEUE_BANDS))

    by_source = Window.partitionBy("source")
    sums = F.sum(floor(rate) * size).alias("whole"), F.sum(size).alias("words")
    bands = docs.groupBy("source", "target", band).agg(*sums)
    prior_words = F.sum(words).over(by_source.orderBy(band.asc_nulls_last())) - words
    bands = bands.withColumn(
        "missing", col("target") - F.sum("whole").over(by_source) - prior_words
    )
    below_target = bands.filter(band.isNotNull() & (col("missing") > 0)).groupBy(
        "source"
    )
    cutoff_bands = stage(
        below_target.agg(F.max(band).alias("band"), F.min("missing").alias("missing"))
    )

    candidates = join_lookup(docs, cutoff_bands, ["source", "band"], "inner")
    candidates = candidates.groupBy("source", band, "missing", "place").agg(
        F.sum(size).alias("words")
    )
    overshoots = F.sum(words).over(by_source.orderBy("place")) - words / 2 > col(
        "missing"
    )
    cutoff = when(overshoots, col("place")).otherwise((band + 1) / _QUEUE_BANDS)
    return (
        candidates.withColumn("cut", cutoff)
        .groupBy("source")
        .agg(F.min("cut").alias("cut"))
    )


def _deterministic_sum(value: Column) -> Column:
    """Sum as decimals so that the result is order-independent and bitwise reproducible."""
    return F.sum(value.cast("decimal(38, 12)")).cast("double")
