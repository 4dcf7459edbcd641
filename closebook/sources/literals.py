"""Small literal DataFrames whose contents are visible to the query optimizer."""

from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can eliminate from joins and unions."""
    columns = (
        f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema
    )
    return spark.range(1).selectExpr(*columns).limit(0)


def create_local_df(
    spark: SparkSession, schema: StructType, rows: Iterable[Sequence[Any]]
) -> DataFrame:
    """Create a small DataFrame as a local relation, which has a known size and needs no worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
