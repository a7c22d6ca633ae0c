"""Arrow-based Python transforms for coarse-grained rows, such as a file, a text block or one day of a series."""

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_BYTES = 8 << 20
BATCH_RECORDS = 10_000

PartitionFunction = Callable[[Iterator[dict]], Iterable[dict]]


def _column_to_list(column: pa.Array) -> list:
    if pa.types.is_list(column.type) and len(column):
        lengths = column.value_lengths().fill_null(0).to_numpy()
        return np.split(
            column.flatten().to_numpy(zero_copy_only=False), lengths.cumsum()[:-1]
        )
    return column.to_pylist()


def _iter_records(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        names = batch.schema.names
        for values in zip(*map(_column_to_list, batch.columns)):
            yield dict(zip(names, values))


def _estimate_size(value: object) -> int:
    if isinstance(value, list):
        return sum(map(_estimate_size, value))
    return len(value) if isinstance(value, str) else getattr(value, "nbytes", 8)


def _iter_batches(
    records: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, n_bytes = [], 0
    for record in records:
        buffer.append(record)
        n_bytes += sum(map(_estimate_size, record.values()))
        if n_bytes >= BATCH_BYTES or len(buffer) >= BATCH_RECORDS:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def map_records(
    df: DataFrame, func: PartitionFunction, schema: StructType | str
) -> DataFrame:
    """Stream each partition through ``func`` as dicts, in Arrow batches of bounded size.

    Array columns are passed as NumPy arrays. Fields missing from a returned dict are null.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)
    return df.mapInArrow(
        lambda batches: _iter_batches(func(_iter_records(batches)), arrow_schema),
        schema,
    )


def map_to_rows(
    df: DataFrame, func: PartitionFunction, columns: Mapping[str, str], shared: str = ""
) -> DataFrame:
    """Run ``map_records`` with a function that yields one array per output column, and explode the arrays into rows.

    ``columns`` maps names to element types. ``shared`` is the DDL of scalar fields repeated on each exploded row.
    """
    array_fields = [
        f"{name} array<{element_type}>" for name, element_type in columns.items()
    ]
    arrays_df = map_records(df, func, ", ".join(filter(None, [shared, *array_fields])))
    return arrays_df.select(
        *arrays_df.drop(*columns).columns, F.inline(F.arrays_zip(*columns))
    )
