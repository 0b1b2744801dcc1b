"""Read the results of a user-supplied query from an external database over JDBC."""

import logging
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct, to_json
from pyspark.sql.types import (
    DateType,
    DecimalType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from studylake.functions.dates import format_timestamp_utc, format_timestamp_ntz

_FETCH_SIZE = 1000

_log = logging.getLogger(__name__)


class ParallelRead(NamedTuple):
    """Settings for a parallel JDBC read, range-partitioned on a numeric, date or timestamp column.

    ``column`` uses the source database's identifier syntax, quoted if necessary.
    """

    column: str
    connections: int = 8

    @property
    def column_name(self) -> str:
        """The unquoted column name, as it appears in the Spark schema."""
        return self.column.strip('"`[]')


def read_query(
    spark: SparkSession,
    url: str,
    query: str,
    parallel: ParallelRead | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Run ``query`` against a JDBC ``url``, passing ``options`` to Spark's JDBC reader."""

    def read_jdbc(table: str, **extra_options: object) -> DataFrame:
        jdbc_options = {
            "url": url,
            "dbtable": table,
            "fetchsize": _FETCH_SIZE,
            **(options or {}),
        }
        return spark.read.format("jdbc").options(**jdbc_options, **extra_options).load()

    subquery = f"({query}) source_rows"
    if parallel is None:
        _log.warning(
            "one task reads the whole query result; name a column to split it by"
        )
        return read_jdbc(subquery)
    column = parallel.column
    bounds_query = (
        f"(SELECT MIN({column}) AS low, MAX({column}) AS high FROM {subquery}) bounds"
    )
    lower_bound, upper_bound = (
        read_jdbc(bounds_query)
        .selectExpr("CAST(low AS STRING)", "CAST(high AS STRING)")
        .first()
    )
    if lower_bound is None:
        return read_jdbc(subquery)
    return read_jdbc(
        subquery,
        partitionColumn=parallel.column_name,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=parallel.connections,
    )


def serialize_rows(df: DataFrame) -> DataFrame:
    """Serialize each row to a JSON object in ``payload``, preserving column names and nulls.

    Dates, decimals and timestamps have no JSON type, so they are written as strings.
    """
    values = [_json_value(field).alias(field.name) for field in df.schema]
    payload = to_json(struct(*values), {"ignoreNullFields": "false"})
    return df.select(payload.alias("payload"))


def _json_value(field: StructField) -> Column:
    column = col(f"`{field.name.replace('`', '``')}`")
    if isinstance(field.dataType, TimestampType):
        return format_timestamp_utc(column)
    if isinstance(field.dataType, TimestampNTZType):
        return format_timestamp_ntz(column)
    if isinstance(field.dataType, DateType | DecimalType):
        return column.cast("string")
    return column
