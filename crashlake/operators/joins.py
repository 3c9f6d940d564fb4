"""Dimension lookups: equi-joins of a fact against a deduplicated dimension.

Both lookups are many-to-one.  A dimension is only broadcast after its row
count has been checked against a bound; above the bound Spark plans a
shuffle join, and adaptive execution may still switch to a broadcast once
it has measured the real size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is broadcast to every executor.  A city or
# weather row is well under 200 bytes, so this keeps a broadcast below ~200 MB.
MAX_BROADCAST_ROWS = 1_000_000


def bounded_broadcast(
    df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, bound: DataFrame | None = None
) -> DataFrame:
    """Mark ``df`` for broadcast only when it holds at most ``max_rows`` rows.

    The check counts ``bound`` when given, a cheaper frame known to have at
    least as many rows as ``df`` (such as the input a dimension is distilled
    from), else ``df`` itself.  Each task sends only its own count.
    """
    n = (bound if bound is not None else df).count()
    return F.broadcast(df) if n <= max_rows else df


def match_keys(
    left: DataFrame,
    right: DataFrame,
    pairs: Sequence[tuple[str, str]],
    null_safe: bool = False,
) -> Column:
    """Conjunction of exact, case-sensitive equalities between key pairs.

    With ``null_safe`` False a NULL on either side never matches.
    """
    cond = None
    for lcol, rcol in pairs:
        eq = left[lcol].eqNullSafe(right[rcol]) if null_safe else left[lcol] == right[rcol]
        cond = eq if cond is None else cond & eq
    return cond


def _keyed_dimension(
    dim: DataFrame, pairs: Sequence[tuple[str, str]], carry: Sequence[str]
) -> DataFrame:
    # Rename the dimension's keys to the fact's names so the join is a plain
    # USING join and only the carried attributes come across.
    cols = [F.col(d).alias(f) for f, d in pairs]
    cols += [F.col(c) for c in carry if c not in {d for _, d in pairs}]
    return dim.select(*cols)


def lookup_required(
    fact: DataFrame,
    dim: DataFrame,
    pairs: Sequence[tuple[str, str]],
    carry: Sequence[str],
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    dim_bound: DataFrame | None = None,
) -> DataFrame:
    """Inner lookup: keep fact rows whose keys match a dimension row.

    Rows with an unknown or NULL key are dropped; ``reject_unmatched`` returns
    exactly those rows.  ``dim_bound`` is passed to ``bounded_broadcast``.
    """
    keyed = bounded_broadcast(_keyed_dimension(dim, pairs, carry), max_broadcast_rows, dim_bound)
    return fact.join(keyed, on=[f for f, _ in pairs], how="inner")


def lookup_optional(
    fact: DataFrame,
    dim: DataFrame,
    pairs: Sequence[tuple[str, str]],
    carry: Sequence[str],
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    dim_bound: DataFrame | None = None,
) -> DataFrame:
    """Left lookup: every fact row stays; unmatched rows carry NULLs.

    ``dim_bound`` is passed to ``bounded_broadcast``.
    """
    keyed = bounded_broadcast(_keyed_dimension(dim, pairs, carry), max_broadcast_rows, dim_bound)
    return fact.join(keyed, on=[f for f, _ in pairs], how="left")


def reject_unmatched(
    fact: DataFrame,
    dim: DataFrame,
    pairs: Sequence[tuple[str, str]],
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    dim_bound: DataFrame | None = None,
) -> DataFrame:
    """The fact rows an inner lookup would drop (left anti join)."""
    keyed = bounded_broadcast(
        _keyed_dimension(dim, pairs, []).distinct(), max_broadcast_rows, dim_bound
    )
    return fact.join(keyed, on=[f for f, _ in pairs], how="left_anti")
