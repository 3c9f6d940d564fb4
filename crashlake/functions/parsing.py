"""Column expressions that read raw landed text into typed values.

Raw accident records keep every field as text.  These helpers turn that text
into timestamps and numbers with JVM-side built-in expressions only, so they
stay inside whole-stage code generation and never raise on bad input: text
that does not parse becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 'yyyy-MM-dd HH:mm:ss' with an optional fraction of a second of any length.
LOCAL_TIMESTAMP_PATTERN = (
    r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):([0-5]\d)(\.\d+)?\z"
)

# A plain decimal number: optional sign, digits with an optional point, and an
# optional exponent.  Words such as 'N/A', 'NaN' or 'Infinity' do not match.
DECIMAL_NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_local_timestamp(text: str | Column) -> Column:
    """Parse 'yyyy-MM-dd HH:mm:ss[.fraction]' as a zone-free TIMESTAMP_NTZ.

    The value is the wall-clock time as written: no time zone is applied, so a
    time inside a daylight-saving gap is kept as is.  Fractions are truncated
    to microseconds.  Impossible dates or times ('2019-02-30', '24:00:00') and
    any other text give NULL.  One regular-expression test fixes the layout,
    so the fields are then cut by position.
    """
    t = _col(text)

    def field(pos: int, length: int) -> Column:
        return F.substring(t, pos, length).cast("int")

    seconds = F.concat(
        F.substring(t, 18, 2), F.lit("."), F.rpad(F.substring(t, 21, 6), 6, "0")
    ).cast("decimal(8,6)")
    return F.when(
        t.rlike(LOCAL_TIMESTAMP_PATTERN),
        F.try_make_timestamp_ntz(field(1, 4), field(6, 2), field(9, 2), field(12, 2), field(15, 2), seconds),
    )


def parse_number(text: str | Column) -> Column:
    """Read text as a decimal number (DOUBLE); anything else gives NULL."""
    t = _col(text)
    return F.when(t.rlike(DECIMAL_NUMBER_PATTERN), t.try_cast("double"))


def parse_whole_number(text: str | Column) -> Column:
    """Read text as a decimal number and keep it as INT when it is whole.

    '3.0' gives 3 and '0' gives 0; '2.5', 'N/A' and out-of-range values give
    NULL.
    """
    t = _col(text)
    d = F.when(t.rlike(DECIMAL_NUMBER_PATTERN), t.try_cast("decimal(38,28)"))
    return F.when(d == F.floor(d), d.try_cast("int"))


def fold_name(text: str | Column) -> Column:
    """Trim surrounding white space and lower-case with Unicode rules.

    Accents are kept, so 'Cañon Vista ' folds to 'cañon vista'.
    """
    return F.lower(F.regexp_replace(_col(text), r"^\s+|\s+$", ""))
