"""Apply a Python function to a column in Arrow batches of bounded size."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from studylake.llm.frames import pack_row, unpack_row

# Approximate number of bytes of a batch converted to Python objects at a time.
SLICE_BYTES = 2**20


def with_computed_columns(
    df: DataFrame, input_col: str, schema_ddl: str, func: Callable[[Any], tuple]
) -> DataFrame:
    """Apply ``func`` to each value of ``input_col`` and add the columns defined by ``schema_ddl``.

    Only the input column is sent to the Python worker. ``func`` is broadcast and persists for the
    lifetime of the worker, so it may hold a model of bounded size and keep a cache.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)
    broadcast_func = df.sparkSession.sparkContext.broadcast(_PickleByValue(func))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in _slice_batches(batches):
            yield pa.array(
                list(map(broadcast_func.value, values.to_pylist())), arrow_type
            )

    # Mark the UDF nondeterministic so the optimizer does not duplicate it in filters on its result.
    computed = arrow_udf(process_batches, schema).asNondeterministic()(input_col)
    output_columns = {name: col("computed")[name] for name in schema.names}
    return unpack_row(pack_row(df, computed=computed), output_columns)


class _PickleByValue:
    """Unpickles as the wrapped function, which a broadcast would otherwise pickle by reference."""

    def __init__(self, func: Callable):
        self._pickled = cloudpickle.dumps(func)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def _slice_batches(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        rows_per_slice = max(1, len(batch) * SLICE_BYTES // max(batch.nbytes, 1))
        for start in range(0, len(batch), rows_per_slice):
            yield batch.slice(start, rows_per_slice)
