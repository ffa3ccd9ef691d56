"""Helpers for keying documents and adding result columns to them."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.operators.joins import lookup

# The text hash distinguishes rows with a duplicate or null `doc_id`.
KEY_COLUMNS = ("doc_id", "text_hash")

# Bytes of text a task processes at a time. A longer text is processed whole.
SLICE_BYTES = 1 << 20


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, treating null as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def to_utf8(column: str = "text") -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return text_or_empty(column).cast("binary")


def select_keyed_text(docs: DataFrame) -> DataFrame:
    """Select the `KEY_COLUMNS` and `text` of each document."""
    return docs.select(*_key_columns(), text_or_empty().alias("text"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Select `KEY_COLUMNS` and nest each row in a `document` struct to avoid name collisions."""
    return docs.select(*_key_columns(), F.struct("*").alias("document"))


def join_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join `results`, which must be unique on `KEY_COLUMNS`. Unmatched rows get nulls."""
    result_columns = [name for name in results.columns if name not in KEY_COLUMNS]
    return lookup(
        pack_documents(docs.drop(*result_columns)), results, KEY_COLUMNS
    ).select("document.*", *result_columns)


def with_row_results(
    df: DataFrame, compute: Callable[..., tuple], inputs: Sequence[Column], schema: str
) -> DataFrame:
    """Add the columns of `schema` by applying `compute` to each row's `inputs`."""
    return with_slice_results(
        df, lambda *columns: zip(*map(compute, *columns)), inputs, schema
    )


def with_slice_results(
    df: DataFrame,
    compute: Callable[..., Iterable[Sequence]],
    inputs: Sequence[Column],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns of `schema`, replacing any of the same name, without a shuffle.

    `compute` takes one list per input and returns one sequence per output column. Batches are
    sliced by the size of the first input, so long texts do not increase a task's memory usage.
    """
    added_schema = StructType.fromDDL(schema)
    passthrough_schema = df.drop(*added_schema.names).schema
    output_schema = StructType([*passthrough_schema, *added_schema])
    types = to_arrow_schema(added_schema).types
    names = output_schema.names
    n_inputs = len(inputs)

    def append_results(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, slice_bytes):
            results = compute(*map(_to_python_values, batch.columns[:n_inputs]))
            arrays = [
                pa.array(values, dtype)
                for values, dtype in zip(results, types, strict=True)
            ]
            yield pa.record_batch([*batch.columns[n_inputs:], *arrays], names=names)

    passthrough_columns = [
        df[f"`{name.replace('`', '``')}`"] for name in passthrough_schema.names
    ]
    columns = [
        column.alias(f"_{index}")
        for index, column in enumerate([*inputs, *passthrough_columns])
    ]
    return df.select(columns).mapInArrow(append_results, output_schema)


def slices(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices whose first column holds about `size` bytes or list items."""
    for batch in filter(len, batches):
        length_fn = (
            pc.list_value_length
            if pa.types.is_list(batch[0].type)
            else pc.binary_length
        )
        cumulative_sizes = np.cumsum(length_fn(batch[0]).to_numpy(), dtype=np.int64)
        split_points = np.flatnonzero(np.diff(cumulative_sizes // size)) + 1
        for start, end in pairwise([0, *split_points, len(batch)]):
            yield batch.slice(start, end - start)


def _to_python_values(array: pa.Array) -> list:
    """Convert an Arrow array to Python values, using NumPy arrays for integer lists."""
    if pa.types.is_list(array.type) and pa.types.is_integer(array.type.value_type):
        return list(array.to_numpy(zero_copy_only=False))
    return array.to_pylist()


def _key_columns() -> list[Column]:
    return [F.col("doc_id"), F.xxhash64(text_or_empty()).alias("text_hash")]
