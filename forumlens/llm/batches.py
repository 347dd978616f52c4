"""Run a Python function over the rows of a DataFrame in small Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

ROWS = 256  # rows turned into Python objects at a time, so long texts stay few in memory

ARROW = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "string": pa.string(),
         "boolean": pa.bool_(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64()),
         "array<int>": pa.list_(pa.int32()), "array<boolean>": pa.list_(pa.bool_()),
         "array<string>": pa.list_(pa.string())}


def values_of(column: pa.Array) -> list:
    """Python values of a column; lists of integers come as numpy arrays, which are far cheaper to make."""
    if not (pa.types.is_list(column.type) and pa.types.is_integer(column.type.value_type)):
        return column.to_pylist()
    numbers, ends = column.values.to_numpy(zero_copy_only=False), column.offsets.to_numpy()
    return [numbers[a:b] if there else None
            for a, b, there in zip(ends[:-1], ends[1:], column.is_valid().to_pylist())]


def map_columns(frame: DataFrame, build: Callable[[], Callable], schema: str) -> DataFrame:
    """Apply a function of columns to every batch of ``frame``.

    ``schema`` lists columns as ``name type``, with the types in ``ARROW``.
    ``build`` runs once per task and returns the function, which gets one
    Python list per input column and returns one list per output
    column. It may return more or fewer rows than it got.
    """
    fields = [(name, ARROW[kind]) for name, kind in map(str.split, schema.split(","))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = build()
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                columns = work(*[values_of(c) for c in batch.slice(start, ROWS).columns])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, kind) for values, (_, kind) in zip(columns, fields)],
                    names=[name for name, _ in fields])

    return frame.mapInArrow(run, schema)


def column_of(build: Callable[[], Callable], returns: str) -> Callable:
    """A column function that maps lists of texts to equally long lists of values of type ``returns``.

    ``build`` runs once per task, as in :func:`map_columns`. Rows stay where they
    are, so a filter on the result moves no text.
    """
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        work = build()
        for batch in batches:
            texts = [None if pd.isna(t) else t for t in batch]
            found = [v for i in range(0, len(texts), ROWS) for v in work(texts[i:i + ROWS])]
            yield pd.Series(found, dtype=object if returns == "string" else None)

    run.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(run, returns)
