"""Parent and child lookups in a one-level code hierarchy, given as ``{parent: children}``."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, array_distinct, coalesce, col, lit, when

Hierarchy = Mapping[str, Sequence[str]]


def parent_or_self(column: str, hierarchy: Hierarchy) -> Column:
    """Return the code's parent, or the code itself if it has none."""
    code = col(column)
    parent_cases = (
        when(code.isin(*children), parent) for parent, children in hierarchy.items()
    )
    return coalesce(*parent_cases, code)


def self_and_parent(column: str, hierarchy: Hierarchy) -> Column:
    """Return an array of the code and its parent, if any."""
    return array_distinct(array(column, parent_or_self(column, hierarchy)))


def children_or_self(column: str, hierarchy: Hierarchy) -> Column:
    """Return an array of the code's children, or of the code itself if it has none."""
    code = col(column)
    child_cases = (
        when(code == parent, lit(list(children)))
        for parent, children in hierarchy.items()
    )
    return coalesce(*child_cases, array(code))
