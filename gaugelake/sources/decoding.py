"""Executor-side text decoding. Uses Python codecs because the JVM's Shift-JIS tables differ from the loggers'.

No supported encoding uses the line feed byte inside a multibyte character. Blocks of complete lines can therefore be
decoded independently, which allows one export to be split across tasks.
"""

import codecs
import sys
from collections.abc import Iterator, Sequence
from itertools import islice
from typing import BinaryIO

from gaugelake.schema import HEADER_LINES

BLOCK_BYTES = 1 << 20
FULL_RANGE = (0, sys.maxsize)
BYTE_ORDER_MARK = codecs.BOM_UTF8.decode()


def iter_line_blocks(stream: BinaryIO, byte_range: tuple[int, int]) -> Iterator[bytes]:
    """Yield the complete lines that start within ``byte_range``, in blocks of about ``BLOCK_BYTES``."""
    start, end = byte_range
    stream.seek(max(start - 1, 0))
    if start:
        stream.readline()
    while (remaining := end - stream.tell()) > 0 and (
        block := stream.read(min(BLOCK_BYTES, remaining))
    ):
        yield block if block.endswith(b"\n") else block + stream.readline()


def probe_range(
    stream: BinaryIO, byte_range: tuple[int, int], encodings: Sequence[str]
) -> tuple[int, int]:
    """Return the range's newline count and a bitmask with bit ``i`` set if ``encodings[i]`` decodes the whole range."""
    n_lines, fits = 0, (1 << len(encodings)) - 1
    for block in iter_line_blocks(stream, byte_range):
        n_lines += block.count(b"\n")
        for index, encoding in enumerate(encodings):
            try:
                if fits >> index & 1:
                    block.decode(encoding)
            except UnicodeDecodeError:
                fits ^= 1 << index
    return n_lines, fits


def select_encoding(fits: int, encodings: Sequence[str]) -> str | None:
    return next(
        (encoding for index, encoding in enumerate(encodings) if fits >> index & 1),
        None,
    )


def _decode_lines(raw_lines: bytes, encoding: str, is_file_start: bool) -> str | None:
    """Decode complete lines to LF-separated text without the final newline, or return ``None`` if there are none."""
    text = raw_lines.decode(encoding).removeprefix(
        BYTE_ORDER_MARK if is_file_start else ""
    )
    return text.replace("\r\n", "\n").removesuffix("\n") if text else None


def read_header(stream: BinaryIO, encoding: str | None) -> dict:
    """Read the metadata every block needs, including the header and the first data line, which sets the column count."""
    stream.seek(0)
    metadata = {
        "encoding": encoding,
        "has_bom": stream.read(len(codecs.BOM_UTF8)) == codecs.BOM_UTF8,
    }
    if encoding:
        stream.seek(0)
        lines = (
            _decode_lines(line, encoding, index == 0)
            for index, line in enumerate(iter(stream.readline, b""))
        )
        metadata["head"] = list(islice(lines, HEADER_LINES))
        metadata["first_body_line"] = next(filter(None, lines), None)
    return metadata


def read_text(
    stream: BinaryIO, byte_range: tuple[int, int], encoding: str, line_no: int
) -> Iterator[dict]:
    """Yield the decoded blocks in ``byte_range``, numbering lines from ``line_no``."""
    for block in iter_line_blocks(stream, byte_range):
        yield {
            "first_line_no": line_no,
            "text": _decode_lines(block, encoding, line_no == 1),
        }
        line_no += block.count(b"\n")
