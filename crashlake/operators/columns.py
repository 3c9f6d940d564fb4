"""Projection operators: keep, flatten, rename and replace columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Backtick a column name so '(', ')', '%' and '.' are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Keep the named columns in the given order.

    Names may contain characters such as '(' or '%'.  A missing column raises
    an AnalysisException when the plan is analysed, before any data is read.
    """
    return df.select(*[F.col(quoted(n)) for n in names])


def flatten_struct(df: DataFrame, struct_col: str, keep: Sequence[str] = ()) -> DataFrame:
    """Promote the members of a struct column to top-level columns.

    The envelope itself is dropped; columns named in ``keep`` are carried
    along in front of the members.
    """
    return df.select(*[F.col(quoted(k)) for k in keep], f"{quoted(struct_col)}.*")


def rename_columns(df: DataFrame, mapping: Mapping[str, str | Column]) -> DataFrame:
    """One projection driven by an output-name -> source mapping.

    Sources are column names or expressions; the output keeps the mapping's
    order and nothing else.
    """
    cols = []
    for out, src in mapping.items():
        c = F.col(quoted(src)) if isinstance(src, str) else src
        cols.append(c.alias(out))
    return df.select(*cols)


def replace_columns(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Overwrite (or add) columns in place, keeping column positions."""
    return df.withColumns(dict(exprs))
