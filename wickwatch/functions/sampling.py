"""Per-series return distributions with temperature scaling, top-k and top-p filtering.

All functions operate on bounded arrays with one series per row, so no shuffle is needed.
Array arguments should be columns or `let` bindings, since they are evaluated once per element.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    coalesce,
    exp,
    get,
    isnan,
    least,
    lit,
    size,
    sort_array,
    transform,
    when,
)

from wickwatch.functions.arrays import last, map_adjacent_pairs, prefix_sums
from wickwatch.functions.columns import let, record
from wickwatch.functions.numeric import log_return

# Number of bins per unit of log return: bin 3 is an increase of about 0.3%.
BINS_PER_UNIT = 1000

# Floating-point tolerance for comparing cumulative probability with top-p.
TOP_P_TOLERANCE = 1e-9


def return_bins(closes: Column) -> Column:
    """Bin the log returns between consecutive closes."""
    return map_adjacent_pairs(
        closes,
        lambda close, previous: F.round(log_return(close, previous) * BINS_PER_UNIT),
    )


def rank_return_bins(closes: Column) -> Column:
    """Return an array of (bin, observed), sorted by descending count and then ascending bin.

    Returns involving an infinite close are excluded.
    """

    def count_bins(bins: Column) -> Column:
        run_starts = array_compact(
            transform(
                bins,
                lambda value, index: when(
                    ~value.eqNullSafe(get(bins, index - 1)), index
                ),
            )
        )
        return let(
            run_starts,
            lambda starts: transform(
                starts, lambda start, index: encode_run(bins, starts, start, index)
            ),
        )

    def encode_run(
        bins: Column, starts: Column, start: Column, index: Column
    ) -> Column:
        return record(
            rarity=start - coalesce(get(starts, index + 1), size(bins)), bin=bins[start]
        )

    bins = sort_array(array_compact(return_bins(closes).try_cast("array<int>")))
    return transform(
        sort_array(let(bins, count_bins)),
        lambda entry: record(bin=entry["bin"], observed=-entry["rarity"]),
    )


def apply_sampling_controls(
    ranked_bins: Column, temperature: Column, top_k: Column, top_p: Column
) -> Column:
    """Apply temperature, top-k and top-p to the output of `rank_return_bins`.

    Returns an array of (bin, observed, probability, cumulative). The most frequent bin is always kept, and is
    the only one kept unless the temperature is positive. A null top-k or top-p disables that filter.
    Counts are divided by the maximum count so that weights cannot overflow at any temperature.
    """
    candidates = when(
        top_k > 0, F.slice(ranked_bins, 1, least(top_k, size(ranked_bins)).cast("int"))
    ).otherwise(ranked_bins)
    has_positive_temperature = (temperature > 0) & ~isnan(temperature)

    def compute_weight(entry: Column, index: Column) -> Column:
        relative_weight = F.pow(
            entry["observed"] / ranked_bins[0]["observed"], 1 / temperature
        )
        return (
            when(index == 0, 1.0)
            .when(has_positive_temperature, relative_weight)
            .otherwise(0.0)
        )

    def apply_top_p(weights: Column, cumulative_weights: Column) -> Column:
        def is_in_nucleus(weight: Column, index: Column) -> Column:
            top_p_reached = (
                get(cumulative_weights, index - 1) / last(cumulative_weights)
                >= top_p - TOP_P_TOLERANCE
            ).eqNullSafe(True)
            return (weight > 0) & ~top_p_reached

        def normalize_entry(nucleus: Column, weight: Column, index: Column) -> Column:
            total_weight = cumulative_weights[size(nucleus) - 1]
            entry = ranked_bins[index]
            return record(
                bin=entry["bin"],
                observed=entry["observed"],
                probability=weight / total_weight,
                cumulative=cumulative_weights[index] / total_weight,
            )

        return let(
            F.filter(weights, is_in_nucleus),
            lambda nucleus: transform(
                nucleus, lambda weight, index: normalize_entry(nucleus, weight, index)
            ),
        )

    return let(
        transform(candidates, compute_weight),
        lambda weights: let(
            prefix_sums(weights),
            lambda cumulative_weights: apply_top_p(weights, cumulative_weights),
        ),
    )


def return_distribution(
    closes: Column, temperature: Column, top_k: Column, top_p: Column
) -> Column:
    """Build the distribution of returns between closes, adjusted by `apply_sampling_controls`."""
    return let(
        rank_return_bins(closes),
        lambda ranked_bins: apply_sampling_controls(
            ranked_bins, temperature, top_k, top_p
        ),
    )


def expected_growth_factor(distribution: Column) -> Column:
    """Return the expected price growth factor for a single step."""
    return aggregate(
        distribution,
        lit(0.0),
        lambda acc, entry: acc
        + entry["probability"] * exp(entry["bin"] / BINS_PER_UNIT),
    )
