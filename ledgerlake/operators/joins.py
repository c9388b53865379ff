"""Join helpers that keep broadcasts behind a proven size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is shipped whole to every task.
BROADCAST_ROW_LIMIT = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only after counting it (up to ``max_rows + 1``).

    Beyond the limit the frame is returned unmarked and Spark plans a
    shuffle join, with adaptive execution splitting skewed partitions.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def ship_by_value(module) -> None:
    """Send a module's Python functions to executors by value.

    Executors then run pandas functions of the library even where the
    package is not installed on their Python path.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(module)
