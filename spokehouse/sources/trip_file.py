"""Streaming, single-pass reader for a trip archive containing exactly one CSV file.

Fields are separated by commas and quoted by double quotes, and records end in LF or CRLF. Text after a
closing quote and bare carriage returns are treated as data. Empty lines and a byte order mark are ignored.
"""

import csv
import io
import lzma
import re
import struct
import sys
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.csv as arrow_csv

from spokehouse.schemas import TRIP_FIELDS

_CHUNK_SIZE = 4 << 20

# Escape bare carriage returns so the CSV parsers do not treat them as record terminators.
_ESCAPE, _ESCAPED_ESCAPE, _ESCAPED_RETURN = "\x01", "\x01e", "\x01r"
_BARE_CR_PATTERN = re.compile("\r(?!\n)")

# Exceptions raised by the ZIP reader and its decompressors on corrupt, encrypted or unsupported content.
_CORRUPTION_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


class _InvalidArchiveError(Exception):
    """Raised when an archive cannot be loaded. The argument is its validation status."""


class TripFile:
    """Trip archive reader. ``status``, ``header`` and ``record_count`` are available once all batches are read."""

    def __init__(self, content: bytes):
        self._content = content
        self.status: str | None = None
        self.header: list[str] | None = None
        self.record_count: int | None = None

    def batches(self) -> Iterator[pa.RecordBatch]:
        """Yield batches of trip columns until the first error. Values stay raw strings; empty fields are null."""
        count = 0
        try:
            for records in self._unpack():
                count += len(records)
                yield from records.to_batches()
            self.status, self.record_count = "ok", count
        except _InvalidArchiveError as error:
            self.status = str(error)
        except _CORRUPTION_ERRORS:
            self.status = "corrupt"
        if self.status in ("corrupt", "not_utf8"):
            self.header = None

    def _unpack(self) -> Iterator[pa.Table]:
        archive = zipfile.ZipFile(io.BytesIO(self._content))
        members = [
            member for member in archive.infolist() if _is_trip_csv(member.filename)
        ]
        if len(members) != 1:
            raise _InvalidArchiveError("several_csv" if members else "no_csv")
        with archive.open(members[0]) as data, io.TextIOWrapper(
            data, "utf-8-sig", newline="\n"
        ) as text:
            # Drain the stream after an error to find the likelier root cause: bad encoding or corruption.
            try:
                try:
                    self._read_header(text)
                    yield from self._read_records(text)
                except _InvalidArchiveError:
                    _drain_stream(text)
                    raise
            except UnicodeDecodeError:
                _drain_stream(data)
                raise _InvalidArchiveError("not_utf8") from None

    def _read_header(self, text: io.TextIOBase) -> None:
        reached_eof = False

        def iter_lines() -> Iterator[str]:
            nonlocal reached_eof
            yield from map(_escape_bare_cr, iter(text.readline, ""))
            reached_eof = True

        csv.field_size_limit(sys.maxsize)
        column_names = pa.array(
            next(filter(None, csv.reader(iter_lines())), []), pa.string()
        )
        self.header = _unescape_bare_cr(column_names).to_pylist()
        if not set(self.header).issuperset(TRIP_FIELDS):
            raise _InvalidArchiveError("missing_columns")
        if reached_eof:
            raise _InvalidArchiveError("ragged")

    def _read_records(self, text: io.TextIOBase) -> Iterator[pa.Table]:
        partial_record = ""
        while (
            chunk := text.read(max(_CHUNK_SIZE, len(partial_record))) + text.readline()
        ):
            records, partial_record = self._parse(
                partial_record + _escape_bare_cr(chunk)
            )
            yield records
        if partial_record:
            raise _InvalidArchiveError("ragged")

    def _parse(self, chunk: str) -> tuple[pa.Table, str]:
        """Return a chunk's complete records and the text of any trailing record with an unclosed quote.

        A sentinel is appended that has too many fields, whether its quote closes an open field or is
        read literally. Arrow therefore always reports the record containing it as invalid.
        """
        sentinel = '."' + "," * len(self.header)
        invalid_rows = []
        selected_columns = [str(self.header.index(name)) for name in TRIP_FIELDS]
        # The leading newline keeps Arrow from dropping a character that looks like a byte order mark.
        data = "\n".join(["", chunk.removesuffix("\n"), sentinel]).encode()

        def handle_invalid_row(row: arrow_csv.InvalidRow) -> str:
            invalid_rows.append(row.text)
            return "skip"

        records = arrow_csv.read_csv(
            pa.BufferReader(data),
            arrow_csv.ReadOptions(
                use_threads=False,
                block_size=len(data) + 1,
                column_names=list(map(str, range(len(self.header)))),
            ),
            arrow_csv.ParseOptions(
                newlines_in_values=True, invalid_row_handler=handle_invalid_row
            ),
            arrow_csv.ConvertOptions(
                check_utf8=False,
                column_types=dict.fromkeys(selected_columns, pa.string()),
                include_columns=selected_columns,
                null_values=[""],
                strings_can_be_null=True,
            ),
        )
        if len(invalid_rows) > 1:
            raise _InvalidArchiveError("ragged")
        columns = (
            list(map(_unescape_bare_cr, records.columns))
            if _ESCAPE in chunk
            else records.columns
        )
        return pa.table(columns, TRIP_FIELDS), invalid_rows[0].removesuffix(sentinel)


def _is_trip_csv(path: str) -> bool:
    """Return whether a ZIP entry is a CSV file, excluding macOS metadata files."""
    is_metadata = path.startswith("__MACOSX/") or path.rpartition("/")[2].startswith(
        "._"
    )
    return path[-4:].lower() == ".csv" and not is_metadata


def _drain_stream(stream: io.IOBase) -> None:
    while stream.read(_CHUNK_SIZE):
        pass


def _escape_bare_cr(text: str) -> str:
    return _BARE_CR_PATTERN.sub(_ESCAPED_RETURN, text.replace(_ESCAPE, _ESCAPED_ESCAPE))


def _unescape_bare_cr(values: pa.Array) -> pa.Array:
    return pc.replace_substring(
        pc.replace_substring(values, _ESCAPED_RETURN, "\r"), _ESCAPED_ESCAPE, _ESCAPE
    )
