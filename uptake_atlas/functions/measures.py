"""Census measures, with binning and labelling helpers for maps."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

AGE_BANDS = ("age_0_24", "age_25_49", "age_50_64", "age_65_plus")
DECILES = 10
QUINTILES = 5
MAX_DEPRIVED_DECILE = 3


def total_population(band_columns: Sequence[str] = AGE_BANDS) -> Column:
    """Sum the age band columns, returning null if any of them is null."""
    return reduce(operator.add, map(F.col, band_columns))


def percent_share(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded half-even to one decimal; null if ``total`` is 0 or null."""
    return F.rint(100 * F.try_divide(part, total) * 10) / 10


def is_deprived(decile: Column) -> Column:
    """Check whether an area is in the three most deprived deciles."""
    return decile.between(1, MAX_DEPRIVED_DECILE)


def equal_width_bin(
    value: Column, lower_bound: Column, upper_bound: Column, num_bins: int
) -> Column:
    """Return the zero-based index of the value's equal-width bin, clamping out-of-range values to the end bins."""
    bin_index = F.coalesce(
        F.floor(
            F.try_divide(num_bins * (value - lower_bound), upper_bound - lower_bound)
        ),
        F.lit(0),
    )
    return F.when(value.isNotNull(), clamp(bin_index, 0, num_bins - 1).cast("int"))


def clamp(
    value: Column, lower_bound: Column | int, upper_bound: Column | int
) -> Column:
    """Clamp a value to an inclusive range; null maps to ``lower_bound``."""
    return F.least(F.greatest(value, F.lit(lower_bound)), F.lit(upper_bound))


def capped_max(value: Column | str, cap: int) -> Column:
    """Aggregate to the maximum value, clamped between 0 and ``cap``; 0 for empty input."""
    return clamp(F.max(value), 0, cap)


def ordinal_label(value: Column | str, labels: Mapping[int, str]) -> Column:
    """Look up the label for an ordinal value, returning null if it is not in ``labels``."""
    key = F.col(value) if isinstance(value, str) else value
    return F.try_element_at(
        F.map_from_arrays(F.lit(list(labels)), F.lit(list(labels.values()))), key
    )


def deprivation_labels(num_bands: int) -> dict[int, str]:
    """Build decile or quintile labels, with descriptive text on the first and last only."""
    endpoint_labels = {
        1: "1 - Most Deprived",
        num_bands: f"{num_bands} - Least Deprived",
    }
    return {
        band: endpoint_labels.get(band, str(band)) for band in range(1, num_bands + 1)
    }
