"""Expressions for expanding rows and controlling query plans."""

from collections.abc import Iterable, Mapping
from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

Variant = Mapping[str, int | float]


def prevent_inlining(expr: Column) -> Column:
    """Wrap an expression in an optimizer barrier so downstream filters and joins do not recompute it.

    Catalyst inlines a column's expression into every pushed-down predicate, but does not push predicates
    through a generator. Use this only for expensive expressions.
    """
    return F.explode(F.array(expr))


def parameter_grid(**param_values: Iterable[int | float]) -> list[Variant]:
    """Return the Cartesian product of the named parameters' values."""
    return [
        dict(zip(param_values, values)) for values in product(*param_values.values())
    ]


def explode_variants(variants: Iterable[Variant]) -> Column:
    """Explode each row into one row per variant, with the variant's entries as columns. Use inside `select`."""
    structs = [
        F.struct(*[F.lit(value).alias(name) for name, value in variant.items()])
        for variant in variants
    ]
    return F.inline(F.array(*structs))
