"""Mix sources to target weights by entropy balancing, using only DataFrame operations.

Among all sampling rates between 0 and ``max_copies`` that meet each source's token target, entropy
balancing selects those closest, in relative entropy, to using every document once. Its convex dual
has one Lagrange multiplier per source, the exponential *tilt*, and gives each document the rate
``min(max_copies, exp(tilt * size))``. Rates change most for long documents, so few are affected.

The dual is solved with Newton's method over document counts per source and size. Rates are then
rounded to integer copy counts by Pareto order sampling: within a source, documents receive one
extra copy in an order that favors large fractional parts, until the target is met.
"""

from collections.abc import Mapping, Sequence
from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    count_if,
    exp,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    map_from_arrays,
    nullif,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from forecourt.llm.columns import pack_row, unpack_row
from forecourt.operators.lookup import Lookup
from forecourt.operators.ranking import add_surrogate_key
from forecourt.operators.rows import collect_metrics
from forecourt.session import get_shuffle_partitions
from forecourt.sources.scratch import materialize, materialize_result

Weights = Mapping[str | None, float] | Sequence[float]

# Relative convergence tolerance for Newton's method. Rounding absorbs the residual.
_TOLERANCE = 1e-4
_MAX_ITERATIONS = 100

# Each source's sampling ranks are bucketed into bands, so only one narrow band has to be sorted.
_BANDS_PER_TASK = 16

# The source is wrapped in a struct to make the join key null-safe.
_SOURCE_KEYS = ["origin"]


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    size: Column,
    budget: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target``, ``rate`` and ``copies`` to each document.

    ``budget`` times the total size is allocated to sources by ``weights``: either a mapping, where
    missing sources have weight 0, or a sequence cycled over the sources in code point order, nulls
    last. Each target is capped at ``max_copies`` times the source size, and the excess is
    redistributed to the other sources. The sum of ``size * copies`` for a source differs from its
    target by at most half a document or 0.01% of the target, whichever is larger. Copy counts are
    deterministic for a given input and seed.

    Null is treated as a separate source. A null or negative size counts as 0, and such a document
    gets one copy unless its source's target is 0. Rows with the same source, id (including null)
    and size get the same copy count, and count as one document in the error bound above.
    """
    weight_values = weights.values() if isinstance(weights, Mapping) else weights
    if max_copies < 1 or budget < 0 or min(weight_values, default=-1) < 0:
        raise ValueError(
            "weights and budget cannot be negative, and one copy must be allowed"
        )
    packed_df = pack_row(
        docs,
        origin=struct(col(source_column).cast("string").alias("source")),
        size=greatest(size.cast("long"), lit(0)),
    ).withColumn("draw", xxhash64(lit(seed), col("row")[id_column], "size"))

    def build_sampling_plan() -> DataFrame:
        sizes = materialize(packed_df.drop("row"))
        counts = materialize(sizes.groupBy("origin", "size").count())
        targets = _allocate_token_targets(counts, weights, budget, max_copies)
        return _with_rounding_cutoff(
            sizes, _solve_tilts(counts, targets, max_copies), max_copies
        )

    plan_lookup = Lookup(
        materialize_result(docs.sparkSession, build_sampling_plan),
        _SOURCE_KEYS,
        frequency="members",
    )
    rates_df = _with_sampling_rates(plan_lookup.join_to(packed_df), max_copies)
    has_extra_copy = coalesce(col("turn") <= col("last_turn"), lit(False))
    return unpack_row(
        rates_df,
        **{name: col(name) for name in ("size", "source_size", "target", "rate")},
        copies=(floor("rate") + has_extra_copy.cast("int")).cast("int"),
    )


def explode_copies(df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, dropping rows where it is 0 or null."""
    copy = explode(array_repeat(lit(0), col("copies")))
    return unpack_row(pack_row(df, copy=copy))


def _allocate_token_targets(
    counts: DataFrame, weights: Weights, budget: float, max_copies: int
) -> DataFrame:
    """Allocate tokens by water-filling until the budget is spent or every source is capped."""
    sources = counts.groupBy("origin").agg(
        F.sum(col("size") * col("count")).alias("source_size"),
        F.sum("count").alias("members"),
        F.min(nullif("size", lit(0))).alias("smallest"),
    )
    sources = materialize(_with_source_weights(sources, weights))
    cap = col("source_size") * float(max_copies)
    tokens_per_weight, prev_capped_count = 0.0, None
    while True:
        is_capped = cap <= col("weight") * tokens_per_weight
        metrics = collect_metrics(
            sources,
            full=count_if(is_capped),
            spare=F.sum(
                col("source_size") * budget - when(is_capped, cap).otherwise(0)
            ),
            weight=F.sum(when(~is_capped, col("weight"))),
        )
        if metrics["full"] == prev_capped_count or not metrics["weight"]:
            return sources.withColumn(
                "target", least(cap, col("weight") * tokens_per_weight)
            )
        tokens_per_weight = max(tokens_per_weight, metrics["spare"] / metrics["weight"])
        prev_capped_count = metrics["full"]


def _with_source_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    source = col("origin.source")
    if not isinstance(weights, Mapping):
        indexed_df = add_surrogate_key(sources, "place", 0, [source.asc_nulls_last()])
        weight_array = lit([float(weight) for weight in weights])
        return indexed_df.select(
            *sources.columns, weight_array[col("place") % len(weights)].alias("weight")
        )
    source_keys = array(
        *[struct(lit(name).cast("string").alias("source")) for name in weights]
    )
    weight_map = map_from_arrays(
        source_keys, lit([float(weight) for weight in weights.values()])
    )
    return sources.withColumn("weight", coalesce(weight_map[col("origin")], lit(0.0)))


def _sampling_rate(max_copies: int) -> Column:
    return when(col("target") == 0, 0.0).otherwise(
        least(exp(col("tilt") * col("size")), lit(float(max_copies)))
    )


def _solve_tilts(counts: DataFrame, targets: DataFrame, max_copies: int) -> DataFrame:
    """Solve all tilts at once with Newton's method, bisecting if a step would leave its bracket."""
    target = col("target")
    tilt = col("tilt")
    source_size = col("source_size")
    # At these bounds, even the smallest document is below the mean rate or at the cap, respectively.
    min_log_rate = coalesce(
        least(F.log(try_divide(target, source_size)), lit(0)), lit(0)
    )
    max_tilt = coalesce(log(2 * max_copies) / col("smallest"), lit(0))
    state = targets.withColumns(
        {
            "low": try_divide(min_log_rate - 1, "smallest"),
            "high": max_tilt,
            "tilt": when(target >= source_size * max_copies, max_tilt).otherwise(0.0),
        }
    )
    rate = _sampling_rate(max_copies)
    tokens = col("count") * col("size") * rate
    expected = col("expected")
    curvature = col("curvature")
    converged = F.abs(expected - target) <= _TOLERANCE * target
    low = when(expected < target, tilt).otherwise(col("low"))
    high = when(expected > target, tilt).otherwise(col("high"))
    # Solve log(expected) = log(target), which is equivalent and nearly linear in the tilt.
    step = F.log(try_divide(target, expected)) * try_divide(expected, curvature)
    in_bracket = (tilt + step > low) & (tilt + step < high)
    next_tilt = (
        when(converged, tilt).when(in_bracket, tilt + step).otherwise((low + high) / 2)
    )

    byte_count = Lookup(state, _SOURCE_KEYS).byte_count
    for _ in range(_MAX_ITERATIONS):
        sums = (
            Lookup(state, _SOURCE_KEYS, byte_count)
            .join_to(counts)
            .groupBy(*state.columns)
            .agg(
                F.sum(tokens).alias("expected"),
                F.sum(when(rate < max_copies, tokens * col("size"))).alias("curvature"),
            )
        )
        # Round to single precision to mask floating-point error that depends on row order.
        updates = {
            "low": low,
            "high": high,
            "tilt": next_tilt.cast("float").cast("double"),
        }
        next_state = materialize(sums.withColumns({**updates, "is_solved": converged}))
        state = next_state.select(*state.columns)
        if next_state.filter(~col("is_solved")).isEmpty():
            return state.select("origin", "source_size", "members", "target", "tilt")
    raise ArithmeticError(f"the tilts did not converge in {_MAX_ITERATIONS} iterations")


def _with_sampling_rates(docs: DataFrame, max_copies: int) -> DataFrame:
    """Add ``rate`` and, for non-integer rates, the sort key ``turn`` used to assign extra copies."""
    fraction = col("rate") - floor("rate")
    uniform = (shiftrightunsigned("draw", 12) + 0.5) / float(1 << 52)
    odds_numerator = uniform * (1 - fraction)
    odds_denominator = (1 - uniform) * fraction
    sort_key = struct(
        (odds_numerator / (odds_numerator + odds_denominator)).alias("rank"), "draw"
    )
    return docs.withColumn("rate", _sampling_rate(max_copies)).withColumn(
        "turn", when(fraction > 0, sort_key)
    )


def _with_rounding_cutoff(
    sizes: DataFrame, tilts: DataFrame, max_copies: int
) -> DataFrame:
    """Add ``last_turn``, the largest sort key whose extra copy moves a source closer to its target."""
    num_bands = _BANDS_PER_TASK * get_shuffle_partitions(sizes.sparkSession)
    rates_df = _with_sampling_rates(
        Lookup(tilts, _SOURCE_KEYS, frequency="members").join_to(sizes), max_copies
    )
    rates_df = rates_df.withColumn("band", floor(col("turn.rank") * num_bands))
    source_window = Window.partitionBy("origin")
    extra_size = col("offered")
    shortfall = col("target") - F.sum("whole").over(source_window)
    band_running_total = F.sum(extra_size).over(source_window.orderBy("band"))
    cutoff_bands = (
        rates_df.groupBy("origin", "target", "band")
        .agg(
            F.sum(floor("rate") * col("size")).alias("whole"),
            F.sum(when(isnotnull("band"), col("size"))).alias("offered"),
        )
        .withColumn("wanted", shortfall - (band_running_total - extra_size))
        .filter(col("wanted") > 0)
        .groupBy("origin")
        .agg(F.max("band").alias("band"), F.min("wanted").alias("wanted"))
    )
    key_running_total = F.sum(extra_size).over(source_window.orderBy("turn"))
    band_start = struct(
        (col("band") / num_bands).alias("rank"), lit(-(2**63)).alias("draw")
    )
    accepted_key = when(
        key_running_total - extra_size / 2 <= col("wanted"), col("turn")
    )
    cutoffs = (
        Lookup(materialize(cutoff_bands), ["origin", "band"])
        .join_to(rates_df, "inner")
        .groupBy("origin", "band", "wanted", "turn")
        .agg(F.sum("size").alias("offered"))
        .withColumn("reached", coalesce(accepted_key, band_start))
        .groupBy("origin")
        .agg(F.max("reached").alias("last_turn"))
    )
    return tilts.join(cutoffs, "origin", "left")
