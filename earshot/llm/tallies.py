"""Looking up counts of a whole corpus from within its texts.

A table of counts grows with the corpus, so it can't be sent to every task. Its most
frequent keys can: they are few, and most look-ups are theirs. The rest is joined.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keys that are sent to every task at most; each takes a few dozen bytes.
LARGEST = 1 << 20


def most_frequent(tallies: DataFrame, count_col: str, largest: int = LARGEST) -> dict[str, np.ndarray]:
    """The rows with the highest counts, as one array for each column.

    The threshold comes from a histogram of the counts on a logarithmic scale, so rows are
    neither sorted nor sent before it is known; all rows above it are taken.
    """
    level = F.floor(F.log2(F.col(count_col).cast("double")) * 16).cast("int")
    threshold, taken = None, 0
    for row in tallies.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        taken += row["count"]
        if taken > largest:
            break
        threshold = row["level"]
    kept = tallies.where(level >= threshold) if threshold is not None else tallies.limit(0)
    table = kept.toArrow()
    return {name: table[name].to_numpy() for name in table.column_names}


def find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each wanted key, whether the sorted ``keys`` hold it, and where."""
    if not len(keys):
        return np.zeros(len(wanted), bool), np.zeros(len(wanted), np.int64)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return keys[at] == wanted, at
