"""Small helpers on top of Spark's array functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, coalesce, get, transform


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it repeatedly."""
    return get(transform(array(value), func), 0)


def non_null_elements(values: Column) -> Column:
    """Return the non-null elements of an array, or an empty array if the input is null."""
    return coalesce(array_compact(values), array())
