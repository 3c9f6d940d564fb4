"""Rule-based quality filter: a table of thresholds compiled into projections.

Every measure is a built-in column expression, so one scan of the texts
decides all rules without user functions, and long or hot sources need no
special care because no row meets another.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"
SYMBOL = r"[#*$%&|<>]"
#: Bits that hold a place in a text: Spark arrays cannot have more entries.
PLACE_BITS = 28

#: Frequent function words of English, German, French and Spanish; running
#: text has several different ones, lists and keyword tables have few.
STOP_WORDS = (
    "the be to of and that have with in is for on it by as was are this from",
    "der die das und ist nicht mit ein eine den von zu für auf des sich dem im",
    "le la les et est des un une que qui dans pour par sur du de pas avec en",
    "el los las y es que una con por para del se no al su como más lo",
)

#: (measure, smallest, largest) that a kept text may have; None is no bound.
RULES: tuple[tuple[str, float | None, float | None], ...] = (
    ("n_words", 50, None),
    ("mean_word_chars", 2, 12),
    ("symbol_ratio", None, 0.1),
    ("n_stop_words", 2, None),
    ("repeat_word_ratio", None, 0.5),
    ("duplicate_line_ratio", None, 0.5),
    ("ellipsis_line_ratio", None, 0.3),
)


def _ratio(part: Column, whole: Column) -> Column:
    return F.coalesce(F.try_divide(part.cast("double"), whole), F.lit(0.0))


def _with_equal_neighbour(name: str, key) -> Column:
    """Entries of a sorted array whose key equals that of the one before or
    after."""
    def same(x, i):
        after = F.coalesce(key(F.get(name, i + 1)) == key(x), F.lit(False))
        before = F.coalesce((i > 0) & (key(F.get(name, F.greatest(i - 1, F.lit(0)))) == key(x)), F.lit(False))
        return after | before

    return F.filter(name, same)


def measure_text(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measures that rules can name, as one struct column ``measures``.

    A null text measures as an empty one: all counts and ratios are 0. Other
    columns stay as they are, whatever their names.
    """
    t = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    spaced = F.array_remove(F.split(t, f"{SPACE}+"), "")
    rows = docs.select(F.struct("*").alias("row"), t.alias("t"), spaced.alias("words"))
    rows = rows.withColumns({
        "hashes": F.transform("words", lambda w: F.xxhash64(w)),
        "lines": F.filter(F.split("t", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")),
    })
    # Words inside three-word runs that the text has more than once.  Sorting
    # run hashes with their places in the low bits brings equal runs together;
    # the few candidates are then compared by their whole hashes.
    runs = F.transform(
        F.slice("hashes", 1, F.greatest(F.size("hashes") - 2, F.lit(0))),
        lambda h, i: F.xxhash64(h, F.get("hashes", i + 1), F.get("hashes", i + 2)),
    )
    rows = rows.withColumn("runs", runs)
    rows = rows.withColumn("sorted", F.when(
        F.size(F.array_distinct("runs")) < F.size("runs"),
        F.array_sort(F.transform("runs", lambda r, i: F.shiftleft(r, PLACE_BITS).bitwiseOR(i.cast("long")))),
    ))
    rows = rows.withColumn("placed", F.array_sort(F.transform(
        _with_equal_neighbour("sorted", lambda x: F.shiftright(x, PLACE_BITS)),
        lambda x: F.struct(
            F.get("runs", x.bitwiseAND(F.lit((1 << PLACE_BITS) - 1)).cast("int")).alias("run"),
            x.bitwiseAND(F.lit((1 << PLACE_BITS) - 1)).alias("at"),
        ),
    )))
    rows = rows.withColumn("again", F.array_sort(F.transform(
        _with_equal_neighbour("placed", lambda x: x["run"]), lambda x: x["at"])))
    covered = F.aggregate(
        F.transform("again", lambda p, i: F.least(F.lit(3), F.coalesce(F.get("again", i + 1) - p, F.lit(3)))),
        F.lit(0).cast("long"), lambda total, n: total + n,
    )
    stops = {w for line in STOP_WORDS for w in line.split()}
    stops = F.array(*map(F.lit, sorted(stops | {w.capitalize() for w in stops})))
    n_words, n_lines = F.size("words").cast("long"), F.size("lines")
    counted = rows.select(
        "row",
        n_words.alias("n_words"),
        (F.char_length("t") - F.regexp_count("t", F.lit(SPACE))).cast("long").alias("word_chars"),
        F.regexp_count("t", F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        (n_lines - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        n_lines.cast("long").alias("n_lines"),
        F.size(F.array_intersect("words", stops)).alias("n_stop_words"),
        F.size(F.filter("lines", lambda x: x.rlike(r"(\.\.\.|…)\s*\z"))).alias("n_ellipsis"),
    )
    measures = F.struct(
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines",
        "n_stop_words",
        _ratio(F.col("word_chars"), F.col("n_words")).alias("mean_word_chars"),
        _ratio(F.col("n_symbols"), F.col("n_words")).alias("symbol_ratio"),
        _ratio(F.col("n_repeat_words"), F.col("n_words")).alias("repeat_word_ratio"),
        _ratio(F.col("n_dup_lines"), F.col("n_lines")).alias("duplicate_line_ratio"),
        _ratio(F.col("n_ellipsis"), F.col("n_lines")).alias("ellipsis_line_ratio"),
    )
    return counted.select("row", measures.alias("measures"))


def broken_rules(measures: Column, rules=RULES) -> Column:
    """The names of the measures outside their bounds, in rule order."""
    def bad(name, low, high):
        m = measures[name]
        tests = [m < low] * (low is not None) + [m > high] * (high is not None)
        return F.when(reduce(Column.__or__, tests), F.lit(name))

    return F.array_compact(F.array(*(bad(*r) for r in rules)))


def apply_quality_rules(docs: DataFrame, text: str = "text", rules=RULES) -> DataFrame:
    """One row per input row: ``row`` (the input row as a struct), its
    ``measures`` and ``broken``, the rules it breaks (empty: keep the text)."""
    measured = measure_text(docs, text)
    return measured.withColumn("broken", broken_rules(F.col("measures"), rules))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts, the basic length and repetition test, and the verdict of all
    quality rules for every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    m = F.col("measures")
    failed = (m["n_words"] < 50) | (100 * m["n_repeat_words"] > 50 * m["n_words"])
    return apply_quality_rules(docs).select(
        F.col("row.doc_id").alias("doc_id"),
        *(m[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        failed.alias("base_failed"),
        (~failed & (F.size("broken") == 0)).alias("kept"),
        "broken",
    )
