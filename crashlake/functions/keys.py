"""Stable surrogate keys derived from natural keys.

A dimension row's id is a pure function of its natural key, so a rebuild, a
retry after a lost executor, an incremental refresh or a streaming append all
produce the same id for the same key without any lookup or shared counter.
The fact side can compute the same id from its own columns, which removes the
join against the dimension entirely.

Encoding: each key part becomes '<character length>:<value>', or '~' when the
part is NULL, and the parts are concatenated.  The key is the first 15 hex
digits (60 bits) of the MD5 of that text, read as a non-negative BIGINT.  The
length prefix keeps ('ab', 'c') apart from ('a', 'bc'), and '~' keeps NULL
apart from every string, which a plain hash of the parts would not.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def encode_natural_key(*parts: str | Column) -> Column:
    """Length-prefixed, NULL-aware text encoding of a composite key."""
    encoded = []
    for p in parts:
        c = F.col(p) if isinstance(p, str) else p
        c = c.cast("string")
        encoded.append(
            F.when(c.isNull(), F.lit("~")).otherwise(
                F.concat(F.length(c).cast("string"), F.lit(":"), c)
            )
        )
    return F.concat(*encoded)


def surrogate_key(*parts: str | Column) -> Column:
    """Non-NULL 60-bit BIGINT id of a composite natural key."""
    digest = F.md5(encode_natural_key(*parts))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def surrogate_key_if_complete(*parts: str | Column) -> Column:
    """The key of the parts, or NULL when any part is NULL.

    This is the foreign key a row carries when an equality join against the
    dimension, which can never match a NULL, would have found the row's key.
    """
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    complete = cols[0].isNotNull()
    for c in cols[1:]:
        complete = complete & c.isNotNull()
    return F.when(complete, surrogate_key(*cols))
