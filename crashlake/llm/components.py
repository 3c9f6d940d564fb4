"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlake.llm.tables import stored


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked to.

    Each round every node takes the smallest label around it and then the label
    of that label, so labels cross a component in about as many rounds as the
    logarithm of its width.  Nothing but a count of changes reaches the driver.
    """
    # Both directions from one pass, as what makes the links may be costly.
    ways = F.array(*(F.struct(F.col(x).alias("node"), F.col(y).alias("other")) for x, y in ((a, b), (b, a))))
    both = stored(links.select(F.inline(ways)).distinct(), "links")
    labels = stored(both.groupBy("node").agg(F.least("node", F.min("other")).alias("component")), "labels")
    while True:
        near = both.join(labels.withColumnRenamed("node", "other"), "other").groupBy("node").agg(F.min("component").alias("near"))
        nearer = labels.join(near, "node").select("node", F.col("component").alias("old"), F.least("component", "near").alias("via"))
        jump = labels.select(F.col("node").alias("via"), F.col("component").alias("far"))
        moved = stored(nearer.join(jump, "via").select("node", "old", F.least("via", "far").alias("component")), "labels")
        labels = moved.drop("old")
        if moved.filter(F.col("old") != F.col("component")).isEmpty():
            return labels
