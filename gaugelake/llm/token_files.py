"""Read and write a corpus as binary files of Huffman-coded token ids, sorted by ascending ``doc_id``.

A folder contains one file per ``doc_id`` range and a Parquet ``manifest`` listing them. The manifest is written last
and includes only files from successful tasks. All numbers are little-endian::

    file:   "HUFTOKS1", ids per block (u32), number of ids (u32), the code length of each id (u8), frames...
    frame:  documents, blocks, bytes of code (u64 each), CRC-32 of the rest (u32),
            doc ids (i64), token counts (i64), bit offset of each block (i64), whether each id is null (u8), codes

All files share one Huffman code, built from corpus-wide token counts. Each block can be decoded independently from its
bit offset, so a reader can decode many blocks at once, or only those of a specific document.
"""

import struct
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugelake.llm.batches import (
    Arrays,
    flat_map_texts,
    map_batches,
    broadcast_model,
    iter_text_slices,
)
from gaugelake.llm.documents import DOCUMENT_KEY, prepare_texts
from gaugelake.llm.huffman import HuffmanCode, compute_code_lengths
from gaugelake.llm.text import counts_to_offsets
from gaugelake.llm.tokens import Encoder, from_binary, to_binary
from gaugelake.sources import raw
from gaugelake.sources.location import Location, PathLike
from gaugelake.workspace import ScratchFolder

MAGIC = b"HUFTOKS1"
FILE_HEADER = "<8sII"
FRAME_HEADER = "<QQQI"
FRAME_BYTES = 1 << 20
MANIFEST_SCHEMA = "shard int, file_name string, n_documents long, n_tokens long"


class Frame(NamedTuple):
    """A batch of complete documents within a token file."""

    doc_ids: pa.Array
    counts: np.ndarray
    checkpoints: np.ndarray
    bits: bytes
    code: HuffmanCode
    block_size: int

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the frame's token ids in ``[start, end)``, decoding only the blocks that contain them."""
        first_block, offset = divmod(start, self.block_size)
        blocks = self.code.decode(
            self.bits,
            self.checkpoints[first_block : -(-end // self.block_size)],
            self.block_size,
        )
        return blocks.ravel()[offset : offset + end - start]


def write_token_files(
    docs: DataFrame,
    folder: PathLike,
    encoder: Encoder,
    max_code_length: int = 18,
    block_size: int = 256,
) -> None:
    """Tokenize each row's text and write the token ids to ``folder``, which must not already contain a manifest.

    An empty text produces only the end token, and duplicate rows are all written. Rows with the same ``doc_id`` are
    ordered by a hash of their text. One file is written per non-empty shuffle partition.
    """
    folder = Location.of(folder)
    if (folder / "manifest").exists():
        raise FileExistsError(f"{folder} already holds token files")
    encoder_bc = broadcast_model(docs.sparkSession, encoder)
    dtype = "<u2" if encoder.n_ids <= 2**16 else "<u4"

    def encode(texts: pa.Array) -> tuple[np.ndarray, Arrays]:
        return np.arange(len(texts)), {
            "ids": to_binary(*encoder_bc.value.encode(texts), dtype)
        }

    with ScratchFolder(docs.sparkSession) as scratch:
        encoded = scratch.table(
            flat_map_texts(prepare_texts(docs), encode, "ids binary"),
            compression="zstd",
        )
        code_lengths = compute_code_lengths(
            _count_ids(encoded, encoder.n_ids, dtype), max_code_length
        )

        def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Arrays]:
            code, frame_sizes = HuffmanCode(code_lengths), []

            def build_frame(rows: pa.RecordBatch) -> bytes:
                ids, counts = from_binary(rows["ids"], dtype)
                frame_sizes.append((len(counts), len(ids)))
                return _serialize_frame(
                    rows["doc_id"], counts, *code.encode(ids, block_size)
                )

            frames = (
                build_frame(batch[chunk])
                for batch in batches
                for chunk in iter_text_slices(batch["ids"], FRAME_BYTES)
            )
            if first_frame := next(frames, None):
                shard = TaskContext.get().partitionId()
                file_name = f"tokens-{shard:06d}-{uuid.uuid4().hex[:12]}.huf"
                header = (
                    struct.pack(FILE_HEADER, MAGIC, block_size, len(code_lengths))
                    + code_lengths.tobytes()
                )
                raw.write_file(folder / file_name, chain([header, first_frame], frames))
                n_documents, n_tokens = np.sum(frame_sizes, axis=0)
                yield {
                    "shard": [shard],
                    "file_name": [file_name],
                    "n_documents": [n_documents],
                    "n_tokens": [n_tokens],
                }

        sorted_docs = encoded.repartitionByRange(*DOCUMENT_KEY).sortWithinPartitions(
            *DOCUMENT_KEY
        )
        map_batches(sorted_docs, write_partition, MANIFEST_SCHEMA).write.parquet(
            str(folder / "manifest")
        )


def read_token_files(spark: SparkSession, folder: PathLike) -> DataFrame:
    """Read token files as ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids`` (little-endian u32)."""
    folder = Location.of(folder)
    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(str(folder / "manifest"))
    start = F.sum("n_tokens").over(
        Window.partitionBy(F.lit(0)).orderBy("shard")
    ) - F.col("n_tokens")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Arrays]:
        for file in chain.from_iterable(batch.to_pylist() for batch in batches):
            position = file["start"]
            for frame in read_frames(folder / file["file_name"]):
                offsets = counts_to_offsets(frame.counts)
                ids = to_binary(frame.ids(0, offsets[-1]), frame.counts)
                yield {
                    "doc_id": frame.doc_ids,
                    "start": position + offsets[:-1],
                    "n_tokens": frame.counts,
                    "ids": ids,
                }
                position += offsets[-1]
            if position != file["start"] + file["n_tokens"]:
                raise ValueError(
                    f"{file['file_name']} is damaged: it doesn't hold the ids that the manifest counts"
                )

    files = manifest.withColumn("start", start).repartition(max(manifest.count(), 1))
    return map_batches(
        files, read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_frames(file: Location) -> Iterator[Frame]:
    """Yield the frames of one token file. Does not require Spark, so training jobs can call it directly."""
    with raw.open_file(file) as stream:
        magic, block_size, n_ids = struct.unpack(
            FILE_HEADER, stream.read(struct.calcsize(FILE_HEADER))
        )
        if magic != MAGIC:
            raise ValueError(f"{file} is not a token file")
        code = HuffmanCode(np.frombuffer(stream.read(n_ids), np.uint8))
        while header := stream.read(struct.calcsize(FRAME_HEADER)):
            n_docs, n_blocks, n_bytes, checksum = struct.unpack(FRAME_HEADER, header)
            index, nulls, bits = map(
                stream.read, (8 * (2 * n_docs + n_blocks), n_docs, n_bytes)
            )
            if zlib.crc32(bits, zlib.crc32(index + nulls)) != checksum:
                raise ValueError(f"{file} is damaged: a frame fails its checksum")
            doc_ids, counts, block_offsets = np.split(
                np.frombuffer(index, "<i8"), [n_docs, 2 * n_docs]
            )
            yield Frame(
                pa.array(doc_ids, mask=np.frombuffer(nulls, bool)),
                counts,
                block_offsets,
                bits,
                code,
                block_size,
            )


def _serialize_frame(
    doc_ids: pa.Array, counts: np.ndarray, bits: bytes, block_offsets: np.ndarray
) -> bytes:
    index = np.concatenate(
        [doc_ids.fill_null(0).to_numpy(), counts, block_offsets]
    ).astype("<i8")
    body = (
        index.tobytes()
        + doc_ids.is_null().to_numpy(zero_copy_only=False).tobytes()
        + bits
    )
    return (
        struct.pack(
            FRAME_HEADER, len(counts), len(block_offsets), len(bits), zlib.crc32(body)
        )
        + body
    )


def _count_ids(encoded: DataFrame, n_ids: int, dtype: str) -> np.ndarray:
    """Count occurrences of each token id. The vocabulary size bounds each task's output and the collected result."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Arrays]:
        counts = np.zeros(n_ids, np.int64)
        for batch in batches:
            for chunk in iter_text_slices(batch["ids"], FRAME_BYTES):
                counts += np.bincount(
                    from_binary(batch["ids"][chunk], dtype)[0], minlength=n_ids
                )
        yield {"id": np.flatnonzero(counts), "n": counts[counts > 0]}

    totals = (
        map_batches(encoded.select("ids"), count_partition, "id int, n long")
        .groupBy("id")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros(n_ids, np.int64)
    counts[totals["id"].to_numpy()] = totals["sum(n)"].to_numpy()
    return counts
