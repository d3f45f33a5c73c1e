"""Array expression helpers that avoid evaluating an expression more than once per row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and bind it for reuse in ``body``, including inside lambdas."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prevent_inlining(value: Column) -> Column:
    """Wrap an expensive projection so downstream filters reuse it instead of recomputing it.

    Predicate pushdown inlines a projected expression into every pushed filter, but Spark does not
    push filters through a generator.
    """
    return F.explode(F.array(value))


def run_end_indices(items: Column) -> Column:
    """Return the last index of each run of consecutive equal elements."""

    def mark_run_ends(arr: Column) -> Column:
        return F.transform(
            arr, lambda item, i: F.when(~item.eqNullSafe(F.get(arr, i + 1)), i)
        )

    return F.array_compact(let(items, mark_run_ends))


def total(values: Column) -> Column:
    """Sum an array of doubles. The array must not contain nulls."""
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)


def l2_normalize(values: Column) -> Column:
    """Scale an array of positive doubles to unit L2 norm; an empty array stays empty."""

    def normalize(arr: Column) -> Column:
        sum_squares = F.aggregate(
            arr, F.lit(0.0), lambda acc, value: acc + value * value
        )
        return let(
            F.sqrt(sum_squares),
            lambda norm: F.transform(arr, lambda value: value / norm),
        )

    return let(values, normalize)
