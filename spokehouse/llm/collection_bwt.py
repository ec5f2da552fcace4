"""External-memory suffix sorting for one bucket of strings, processed column by column.

Each step inserts one more symbol of every string, from the last column to the first, into the
collection's Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array. Both are only read
and written sequentially. See Cox, Garofalo, Rosone and Sciortino, "Lightweight LCP construction for very
large collections of strings", Journal of Discrete Algorithms 37, 2016.
"""

import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing

import numpy as np
from pyarrow.fs import FileSystem

# One row per sorted suffix: its preceding (BWT) symbol, its start offset, and its LCP with the previous row.
ROW_DTYPE = np.dtype([("before", "<i4"), ("suffix", "<i4"), ("common", "<i4")])

_RAW_ROW_DTYPE = np.dtype((np.void, ROW_DTYPE.itemsize))


def sort_suffixes(
    symbols: np.ndarray, work_dir: str, rows_per_block: int = 1 << 16
) -> np.ndarray:
    """Return one row per suffix, in sorted order. Ties are broken by the order of the input strings.

    ``symbols`` holds strings of positive integers, with a 0 sentinel before the first and after each one.
    Temporary files are written to a new subdirectory of ``work_dir`` that is private to this call.
    """
    suffixes = np.flatnonzero(symbols == 0)[1:]
    places = np.arange(len(suffixes))
    # Number of suffixes starting with each symbol. Empty suffixes start with 0.
    symbol_counts = np.zeros(symbols.max() + 1, np.int32)
    symbol_counts[0] = len(suffixes)
    with closing(_SequentialRowFile(work_dir, rows_per_block)) as row_file:
        row_file.rewrite([_rows(symbols, suffixes, 0)])
        while (is_active := symbols[suffixes - 1] > 0).any():
            suffixes, places = suffixes[is_active] - 1, places[is_active]
            column = symbols[suffixes]
            rank, prev_lcp, next_lcp = _scan_ranks_and_lcp(
                row_file.blocks(), column, places, len(symbol_counts)
            )
            np.add.at(symbol_counts, column, np.int32(1))
            places = np.cumsum(symbol_counts, dtype=np.int32)[column - 1] + rank
            order = np.argsort(places)
            suffixes, places = suffixes[order], places[order]
            row_file.rewrite(
                _insert_rows(
                    row_file.blocks(),
                    _rows(symbols, suffixes, prev_lcp[order]),
                    places,
                    next_lcp[order],
                )
            )
        return np.concatenate(list(row_file.blocks()))


def _rows(
    symbols: np.ndarray, suffixes: np.ndarray, lcp: np.ndarray | int
) -> np.ndarray:
    rows = np.empty(len(suffixes), ROW_DTYPE)
    rows["before"], rows["suffix"], rows["common"] = (
        symbols[suffixes - 1],
        suffixes,
        lcp,
    )
    return rows


def _scan_ranks_and_lcp(
    blocks: Iterable[np.ndarray],
    column: np.ndarray,
    places: np.ndarray,
    alphabet_size: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Scan the BWT for the ranks and LCPs that result from prepending ``column`` to the suffixes at rows ``places``.

    Returns each new suffix's rank among those starting with the same symbol, and its LCPs with its
    predecessor and successor. Those neighbours extend the nearest rows with the same BWT symbol,
    so each new LCP is one more than the minimum LCP over the range to that row.
    """
    in_column = np.zeros(alphabet_size, bool)
    in_column[column] = True
    selections, block_offset = [], 0
    for block in blocks:
        is_selected = in_column.take(block["before"])
        is_selected[-1] = True
        rows = np.flatnonzero(is_selected)
        block_min_lcp = np.minimum.reduceat(
            block["common"], np.append(0, rows[:-1] + 1)
        )
        selections.append((block_offset + rows, block["before"][rows], block_min_lcp))
        block_offset += len(block)
    rows, bwt_symbols, min_lcp = map(np.concatenate, zip(*selections))

    # Sort the selected rows by (symbol, position), with a sentinel at each end that matches no symbol.
    keys = np.concatenate(
        [
            [-1],
            np.sort(bwt_symbols * np.int64(len(rows)) + np.arange(len(rows))),
            [alphabet_size * len(rows)],
        ]
    )
    current = np.searchsorted(rows, places)
    base_keys = column * np.int64(len(rows))
    key_indices = np.searchsorted(keys, base_keys + current)
    predecessors = keys[key_indices - 1] - base_keys
    successors = keys[key_indices + 1] - base_keys
    starts = np.append(predecessors, current) + 1
    ends = np.append(current, successors)
    has_neighbour = np.append(predecessors >= 0, successors < len(rows))
    lcp = np.zeros(len(has_neighbour), np.int32)
    lcp[has_neighbour] = 1 + _range_minima(
        min_lcp, starts[has_neighbour], ends[has_neighbour]
    )
    return key_indices - np.searchsorted(keys, base_keys), *np.split(lcp, 2)


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of each inclusive range, using two overlapping power-of-two intervals (sparse table)."""
    minima = np.empty(len(starts), values.dtype)
    levels = np.frexp(ends - starts + 1)[1] - 1
    for level in range(levels.max(initial=-1) + 1):
        queries = np.flatnonzero(levels == level)
        width = 1 << level
        minima[queries] = np.minimum(
            values[starts[queries]], values[ends[queries] + 1 - width]
        )
        values = np.minimum(values[:-width], values[width:])
    return minima


def _insert_rows(
    blocks: Iterable[np.ndarray],
    rows: np.ndarray,
    places: np.ndarray,
    next_lcp: np.ndarray,
) -> Iterator[np.ndarray]:
    """Insert ``rows`` at the output positions ``places``, and update the LCP of the row following each one."""
    input_positions = places - np.arange(len(places))
    block_offset = 0
    n_inserted = 0
    for block in blocks:
        to_insert = slice(
            n_inserted, np.searchsorted(input_positions, block_offset + len(block))
        )
        merged = np.insert(
            block.view(_RAW_ROW_DTYPE),
            input_positions[to_insert] - block_offset,
            rows[to_insert].view(_RAW_ROW_DTYPE),
        ).view(ROW_DTYPE)
        merged["common"][places[to_insert] + 1 - block_offset - n_inserted] = next_lcp[
            to_insert
        ]
        yield merged
        block_offset = block_offset + len(block)
        n_inserted = to_insert.stop
    yield rows[n_inserted:]


class _SequentialRowFile:
    """A temporary file of rows that supports only sequential reads and full rewrites."""

    def __init__(self, work_dir: str, rows_per_block: int):
        self._files, parent_dir = FileSystem.from_uri(work_dir)
        self._folder = f"{parent_dir}/{uuid.uuid4().hex}"
        self._version = 0
        self._block_bytes = rows_per_block * ROW_DTYPE.itemsize
        self._files.create_dir(self._folder)

    def blocks(self) -> Iterator[np.ndarray]:
        with self._files.open_input_stream(f"{self._folder}/{self._version}") as stream:
            while data := stream.read(self._block_bytes):
                yield np.frombuffer(data, ROW_DTYPE)

    def rewrite(self, blocks: Iterable[np.ndarray]) -> None:
        with self._files.open_output_stream(
            f"{self._folder}/{self._version + 1}"
        ) as stream:
            for block in blocks:
                stream.write(block.view(np.uint8))
        if self._version:
            self._files.delete_file(f"{self._folder}/{self._version}")
        self._version += 1

    def close(self) -> None:
        self._files.delete_dir(self._folder)
