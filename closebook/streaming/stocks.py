"""A change feed of the stock extracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from closebook.plans.stocks import (
    ATTRIBUTES,
    STOCK_SCD2_SPEC,
    get_latest_extract,
    build_stock_versions,
)
from closebook.schemas import (
    STOCK_ATTRIBUTES,
    STOCK_EXTRACTS,
    STRING,
    TIMESTAMP,
    schema,
)
from closebook.sources.publishing import WriteMode
from closebook.sources.tables import Table, Write
from closebook.streaming.sinks import publish_each_batch

CHANGES = schema(
    schema(symbol=STRING, snapshot_at=TIMESTAMP, change_type=STRING),
    STOCK_ATTRIBUTES,
    **{f"old_{name}": STRING for name in ATTRIBUTES},
)


class StockChangeFeed:
    """Tracks the stocks added, changed and removed between consecutive extracts.

    Extracts must arrive complete and in chronological order. Only the latest is kept as state.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._feed = Table(spark, root, "stock_changes", CHANGES)
        self._last_extract = Table(spark, root, "last_extract", STOCK_EXTRACTS)

    def follow(self, extracts: DataFrame) -> DataStreamWriter:
        """Return a writer that appends to the feed from a stream of extract rows."""
        return publish_each_batch(extracts, self._feed, self._writes_for)

    def read(self) -> DataFrame:
        """Return all changes recorded so far."""
        return self._feed.read()

    def _writes_for(self, batch_df: DataFrame) -> list[Write]:
        extracts = self._last_extract.read().unionByName(batch_df)
        is_new_change = (
            col("snapshot_at") >= batch_df.agg(F.min("snapshot_at")).scalar()
        )
        changes = STOCK_SCD2_SPEC.changes(build_stock_versions(extracts)).filter(
            is_new_change
        )
        return [
            Write(self._feed, WriteMode.APPEND, changes),
            Write(
                self._last_extract, WriteMode.OVERWRITE, get_latest_extract(extracts)
            ),
        ]
