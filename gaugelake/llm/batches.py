"""Apply vectorised functions to texts in size-bounded Arrow batches."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Intermediate arrays use tens of bytes per character. At this slice size they fit in the CPU cache.
SLICE_BYTES = 1 << 18

Arrays = Mapping[str, object]
Ranges = list[tuple[int, int]]


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object with its class definition, so that executors don't need this package installed."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Iterate over slices of whole texts. Each holds at most ``slice_bytes``, not counting its first text."""
    # Freeing a block this large makes glibc reuse working memory instead of calling mmap for every slice.
    np.empty(24 << 20, np.uint8)
    slice_ids = (
        np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy() + 1, dtype=np.int64)
        // slice_bytes
    )
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def split_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch["text"], slice_bytes)
    )


def build_list_array(offsets: np.ndarray, values: np.ndarray | Arrays) -> pa.ListArray:
    """Split ``values`` into lists at ``offsets``. A mapping of named arrays produces lists of structs."""
    if isinstance(values, Mapping):
        values = pa.StructArray.from_arrays(list(values.values()), list(values))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def _build_record_batch(arrays: Arrays, schema: pa.Schema) -> pa.RecordBatch:
    def build_column(field: pa.Field) -> pa.Array:
        values = arrays[field.name]
        return (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )

    return pa.RecordBatch.from_arrays(
        [build_column(field) for field in schema], schema=schema
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Arrays]],
    ddl: str,
) -> DataFrame:
    """Stream each partition through ``func``, which yields batches with one array per column in ``ddl``."""
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)
    return df.mapInArrow(
        lambda batches: (
            _build_record_batch(arrays, arrow_schema) for arrays in func(batches)
        ),
        schema,
    )


def flat_map_texts(
    df: DataFrame,
    func: Callable[[pa.Array], tuple[np.ndarray, Arrays]],
    ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Replace ``text`` with zero or more rows. ``func`` returns each row's source text index and the new columns."""
    passthrough_schema = df.drop("text").schema

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Arrays]:
        for batch in split_batches(batches, slice_bytes):
            source_indices, arrays = func(batch["text"])
            if len(source_indices):
                yield {
                    name: batch[name].take(source_indices)
                    for name in passthrough_schema.names
                } | dict(arrays)

    return map_batches(
        df,
        process_partition,
        ", ".join(
            [
                *(f"{f.name} {f.dataType.simpleString()}" for f in passthrough_schema),
                ddl,
            ]
        ),
    )


def compute_text_metrics(
    text: Column, func: Callable[[pa.Array], Arrays], ddl: str
) -> Column:
    """Return a struct of the metrics that ``func`` computes for each text. ``text`` must not be null."""
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)

    def compute_metrics(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _build_record_batch(
                    func(texts[row_slice]), arrow_schema
                ).to_struct_array()
                for row_slice in iter_text_slices(texts)
            ]
        )

    # Mark the UDF nondeterministic so the optimizer doesn't evaluate it in both a filter and the projection.
    return F.arrow_udf(compute_metrics, schema).asNondeterministic()(text)


def edit_spans(
    text: Column, spans: Column, edit_func: Callable[[str, Ranges], str]
) -> Column:
    """Merge ``spans`` (``start``, ``end``) into sorted, disjoint ranges and apply ``edit_func(text, ranges)``.

    Texts without spans are unchanged and never leave the JVM.
    """

    def edit_row(row_text: pa.Scalar, row_spans: pa.Scalar) -> str:
        ranges = []
        for start, end in sorted(
            zip(
                *(row_spans.values.field(name).to_pylist() for name in ("start", "end"))
            )
        ):
            if ranges and start <= ranges[-1][1]:
                ranges[-1] = (ranges[-1][0], max(ranges[-1][1], end))
            else:
                ranges.append((start, end))
        return edit_func(row_text.as_py(), ranges)

    def edit_batch(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(
            [
                edit_row(*row) if row[0].is_valid else None
                for row in zip(texts, span_lists)
            ],
            pa.string(),
        )

    return F.coalesce(
        F.arrow_udf(edit_batch, "string")(F.when(F.size(spans) > 0, text), spans), text
    )
