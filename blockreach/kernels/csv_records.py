"""Find the records in one split (byte range) of a CSV file whose quoted fields may contain line breaks.

Whether a line feed ends a record depends on all preceding quotes. A line, or any run of lines, changes the quote state
in one of four ways: it preserves it, toggles it, or sets it to true or false. Each split can therefore compute its
state transition without knowing its initial state, which a prefix scan over the splits then resolves. A quote opens a
quoted field only at the start of the field, so a stray quote inside an unquoted field has no effect.

A line belongs to the split in which it starts, and a record to the split of its first line. Blank lines are not records.
"""

from __future__ import annotations

import codecs
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from blockreach.kernels import arrays, storage

_QUOTED_TEXT = '(?:[^"]|"")*'
_BARE_TEXT = '(?:[^",][^,]*)?'
_CELLS = f'(?:(?:"{_QUOTED_TEXT}")?{_BARE_TEXT},)*'
# Match lines that end inside a quoted field: the first pattern for lines starting unquoted, the second for quoted.
_ENDS_QUOTED = (
    rf'\A{_CELLS}"{_QUOTED_TEXT}\z',
    rf'\A{_QUOTED_TEXT}(?:"{_BARE_TEXT},{_CELLS}"{_QUOTED_TEXT})?\z',
)
_READ_AHEAD_BYTES = 16 << 10
_SUMMARY_TYPE = pa.struct(
    {
        "lines": pa.int64(),
        "ends_quoted": pa.list_(pa.bool_()),
        "records": pa.list_(pa.int64()),
    }
)


def summarise(paths: pa.Array, lows: pa.Array, highs: pa.Array) -> pa.Array:
    """Return each split's ``lines`` count, plus ``ends_quoted`` and ``records`` for an unquoted and a quoted start."""
    summaries = []
    for path, low, high in zip(paths.to_pylist(), lows.to_pylist(), highs.to_pylist()):
        with _open(path) as file:
            lines, _ = _read_lines(file, low, high)
        states = quote_states(lines)
        record_counts = [len(_record_starts(lines, in_quotes)) for in_quotes in states]
        summaries.append((len(lines), states[:, -1].tolist(), record_counts))
    return pa.array(summaries, _SUMMARY_TYPE)


def read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the ``record_no``, ``first_line`` and ``text`` of the records in each split, excluding headers.

    Each input row has the number of preceding ``lines`` and ``records``, the initial ``quoted`` state and a
    ``has_header`` flag.
    """
    for split in (row for batch in batches for row in batch.to_pylist()):
        with _open(split["path"]) as file:
            lines, end = _read_lines(file, split["low"], split["high"])
            in_quotes = quote_states(lines)[int(split["quoted"])]
            starts, read_ahead = (
                _record_starts(lines, in_quotes)[int(split["has_header"]) :],
                _READ_AHEAD_BYTES,
            )
            while (
                len(starts) and in_quotes[starts[-1] + 1 :].all() and end < file.size()
            ):
                next_lines, end = _read_lines(file, end, end + read_ahead)
                lines, in_quotes = pa.concat_arrays([lines, next_lines]), np.append(
                    in_quotes, quote_states(next_lines)[1, 1:]
                )
                read_ahead *= 2
        bounds = np.append(np.flatnonzero(~in_quotes[:-1]), len(lines))
        records = arrays.concat_binary_runs(lines[bounds[0] :], np.diff(bounds)).take(
            np.searchsorted(bounds, starts)
        )
        record_numbers = split["records"] + 1 + np.arange(len(starts))
        first_lines = split["lines"] + 1 + starts
        yield pa.record_batch(
            {
                "record_no": record_numbers,
                "first_line": first_lines,
                "text": _strip_line_endings(records),
            }
        )


def quote_states(lines: pa.Array) -> np.ndarray:
    """Return the quote state before each line and after the last. Row 0 starts outside quotes and row 1 inside."""
    quote_line_idx = np.flatnonzero(
        pc.match_substring(lines, '"').to_numpy(zero_copy_only=False)
    )
    regex_matches = (
        pc.match_substring_regex(lines.take(quote_line_idx), pattern)
        for pattern in _ENDS_QUOTED
    )
    from_unquoted, from_quoted = (
        matches.to_numpy(zero_copy_only=False) for matches in regex_matches
    )
    toggle_parity = np.logical_xor.accumulate(from_unquoted & ~from_quoted)
    last_reset = np.maximum.accumulate(
        np.where(from_unquoted == from_quoted, np.arange(len(quote_line_idx)), -1)
    )
    initial_states = np.array([[False], [True]])
    end_states = (
        np.where(
            last_reset >= 0, (from_unquoted ^ toggle_parity)[last_reset], initial_states
        )
        ^ toggle_parity
    )
    return np.repeat(
        np.hstack([initial_states, end_states]),
        np.diff(quote_line_idx, prepend=-1, append=len(lines)),
        axis=1,
    )


def _open(path: str) -> pa.NativeFile:
    filesystem, file_path = storage.resolve_filesystem(path)
    return filesystem.open_input_file(file_path)


def _read_lines(file: pa.NativeFile, low: int, high: int) -> tuple[pa.Array, int]:
    """Return the complete lines starting in byte range ``[low, high)``, with line feeds, and the end offset."""
    start = max(low - 1, 0)
    data = bytearray(file.read_at(min(high, file.size()) - start, start))
    first_line_offset = data.find(b"\n") + 1 or len(data) if low else 0
    while first_line_offset < len(data) < file.size() - start and not data.endswith(
        b"\n"
    ):
        text, newline, _ = file.read_at(_READ_AHEAD_BYTES, start + len(data)).partition(
            b"\n"
        )
        data += text + newline
    if not low and data.startswith(codecs.BOM_UTF8):
        first_line_offset = len(codecs.BOM_UTF8)
    split_bytes = np.frombuffer(data, np.uint8)[first_line_offset:]
    line_offsets = np.union1d(
        np.flatnonzero(split_bytes == ord("\n")) + 1, [0, len(split_bytes)]
    )
    return arrays.binary(split_bytes, np.diff(line_offsets)), start + len(data)


def _record_starts(lines: pa.Array, in_quotes: np.ndarray) -> np.ndarray:
    is_blank = pc.is_in(lines, pa.array([b"\n", b"\r\n"])).to_numpy(
        zero_copy_only=False
    )
    return np.flatnonzero(~in_quotes[:-1] & ~is_blank)


def _strip_line_endings(records: pa.Array) -> pa.Array:
    for ending in ("\n", "\r"):
        records = pc.if_else(
            pc.ends_with(records, ending), pc.binary_slice(records, 0, -1), records
        )
    return records
