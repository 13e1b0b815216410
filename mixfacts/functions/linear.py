"""Linear algebra on small array columns, for fitting one regression per group."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array, lit, sequence, transform, when


def symmetric_matrix(
    names: Sequence[str], entry_fn: Callable[[str, str], Column]
) -> Column:
    """Build a symmetric matrix as an array of rows, calling ``entry_fn`` once per pair of names."""
    entries = {(a, b): entry_fn(a, b) for a in names for b in names if a <= b}
    return array(
        *(array(*(entries[min(a, b), max(a, b)] for b in names)) for a in names)
    )


def dot(left: Column, right: Column) -> Column:
    """Return the dot product of two arrays, over the length of ``left``."""
    products = transform(left, lambda x, i: x * right[i])
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)


def ridge_coefficients(scatter: Column, penalties: Sequence[float]) -> Column:
    """Solve for ridge regression coefficients, with a separate L2 penalty for each.

    ``scatter`` holds the summed cross products of the predictors, with the response in the last
    row and column. The penalized system is positive definite, so Gauss-Jordan elimination needs
    no row swaps.
    """
    size = len(penalties)
    penalty_array = lit([float(penalty) for penalty in penalties])

    def map_elements(
        matrix: Column, func: Callable[[Column, Column, Column], Column]
    ) -> Column:
        return transform(
            matrix, lambda row, i: transform(row, lambda x, j: func(x, i, j))
        )

    def eliminate(matrix: Column, pivot: Column) -> Column:
        def update_element(x: Column, i: Column, j: Column) -> Column:
            scaled = matrix[pivot][j] / matrix[pivot][pivot]
            return when(i == pivot, scaled).otherwise(x - matrix[i][pivot] * scaled)

        return map_elements(matrix, update_element)

    augmented_matrix = map_elements(
        F.slice(scatter, 1, size),
        lambda x, i, j: x + when(i == j, penalty_array[i]).otherwise(0),
    )
    reduced_matrix = aggregate(
        sequence(lit(0), lit(size - 1)), augmented_matrix, eliminate
    )
    return transform(reduced_matrix, lambda row: row[size])
