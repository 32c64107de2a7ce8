"""Split a byte range of a WARC file into records and hash their stored bytes.

A record, plain or gzipped, is detected from its leading bytes alone and extends to the start of the next one. Header
lengths are not trusted, so corruption stays local, every byte belongs to a record, and a task can start at any offset.
"""

from __future__ import annotations

import base64
import hashlib
import itertools
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa

from blockreach.kernels import storage

# Merkle leaves and internal nodes use different hash prefixes, so one cannot be substituted for the other (RFC 6962).
LEAF_PREFIX = b"\x00"

_RECORD_END = b"\r\n\r\n"
_VERSION = re.compile(rb"WARC/\d\.\d+\r\n")
_PLAIN_START = re.compile(rb"WARC/(?<=\r\n\r\nWARC/)")
_MEMBER_START = re.compile(rb"\x1f\x8b\x08")
_TARGET = re.compile(rb"\r\nWARC-Target-URI:[ \t]*([^\r\n]*)\r\n", re.IGNORECASE)
_LENGTH = re.compile(rb"\r\nContent-Length:[ \t]*(\d+)", re.IGNORECASE)
_BLOCK_DIGEST = re.compile(
    rb"\r\nWARC-Block-Digest:[ \t]*(md5|sha1|sha256|sha512):(\w+)", re.IGNORECASE
)
_HEAD_BYTES = 2048
# This many compressed bytes decompress to at most 16 MB.
_INFLATE_BYTES = 16 << 10
_BLOCK_BYTES = 1 << 20
_ROWS_PER_BATCH = 10_000
_LEAF = pa.struct(
    {
        "replica": "string",
        "file": "string",
        "offset": "int64",
        "length": "int64",
        "url": "string",
        "digest": "binary",
    }
)


def hash_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each input split, hash the records in ``path`` that start within the byte range ``[low, high)``."""
    for split in itertools.chain.from_iterable(batch.to_pylist() for batch in batches):
        fs, path = storage.resolve_filesystem(split["path"])
        with fs.open_input_file(path) as file:
            records = _records(
                file, split["low"], split["high"], split["file"].endswith(".gz")
            )
            while chunk := list(itertools.islice(records, _ROWS_PER_BATCH)):
                leaves = [
                    (split["replica"], split["file"], *record) for record in chunk
                ]
                yield pa.RecordBatch.from_struct_array(pa.array(leaves, _LEAF))


def are_sound(paths: pa.Array, offsets: pa.Array, lengths: pa.Array) -> pa.Array:
    """Return whether each record passes its integrity checks: its gzip CRC, or its length and any block digest."""
    results = []
    records = zip(paths.to_pylist(), offsets.to_pylist(), lengths.to_pylist())
    for path, group in itertools.groupby(records, lambda record: record[0]):
        fs, fs_path = storage.resolve_filesystem(path)
        with fs.open_input_file(fs_path) as file:
            is_valid = (
                _is_complete_gzip_member if path.endswith(".gz") else _matches_header
            )
            results += [
                is_valid(file.get_stream(offset, length)) for _, offset, length in group
            ]
    return pa.array(results, pa.bool_())


def _is_complete_gzip_member(record: pa.NativeFile) -> bool:
    decompressor = zlib.decompressobj(wbits=31)
    try:
        while not decompressor.unused_data and (data := record.read(_INFLATE_BYTES)):
            decompressor.decompress(data)
    except zlib.error:
        return False
    return decompressor.eof and not decompressor.unused_data


def _matches_header(record: pa.NativeFile) -> bool:
    header, _, data = record.read(_BLOCK_BYTES).partition(_RECORD_END)
    if not (_VERSION.match(header) and (length := _LENGTH.search(header))):
        return False
    expected = _BLOCK_DIGEST.search(header)
    remaining = int(length[1])
    digest = hashlib.new(expected[1].decode().lower() if expected else "sha1")
    while data and len(data) <= remaining:
        digest.update(data)
        data, remaining = record.read(_BLOCK_BYTES), remaining - len(data)
    digest.update(data[:remaining])
    encodings = base64.b32encode(digest.digest()).rstrip(b"="), base64.b16encode(
        digest.digest()
    )
    return data[remaining:] + record.read(_HEAD_BYTES) == _RECORD_END and (
        not expected or expected[2].upper() in encodings
    )


def _records(
    file: pa.NativeFile, low: int, high: int, is_gzip: bool
) -> Iterator[tuple[int, int, str | None, bytes]]:
    """Yield the offset, length, URL and digest of each record. An empty file yields one empty record."""
    offset = 0 if low == 0 else None
    url = None
    end = low
    digest = hashlib.sha256(LEAF_PREFIX)
    for header, chunk in _pieces(file, low, is_gzip):
        if end >= high and (header is not None or offset is None):
            break
        if header is not None:
            if offset is not None and end > offset:
                yield offset, end - offset, url, digest.digest()
            target = _TARGET.search(header.partition(b"\r\n\r\n")[0] + b"\r\n")
            offset = end
            url = target and target[1].decode(errors="replace")
            digest = hashlib.sha256(LEAF_PREFIX)
        digest.update(chunk)
        end += len(chunk)
    if offset is not None:
        yield offset, end - offset, url, digest.digest()


def _pieces(
    file: pa.NativeFile, low: int, is_gzip: bool
) -> Iterator[tuple[bytes | None, bytes]]:
    """Read the file from offset ``low`` and yield ``(header, chunk)`` pairs of bounded size.

    If a chunk starts a record, ``header`` holds the record's leading uncompressed bytes. Otherwise it is ``None``.
    """
    for offset in range(low, file.size(), _BLOCK_BYTES):
        pos, header = len(_RECORD_END), None
        lookbehind = (
            _RECORD_END + file.read_at(min(offset, pos), max(offset - pos, 0))
        )[-pos:]
        data = lookbehind + file.read_at(_BLOCK_BYTES + _HEAD_BYTES, offset)
        stop = pos + _BLOCK_BYTES
        for match in (_MEMBER_START if is_gzip else _PLAIN_START).finditer(data, pos):
            start = match.start()
            if start < stop and (
                next_header := _read_header(data[start : start + _HEAD_BYTES], is_gzip)
            ):
                yield header, data[pos:start]
                pos, header = start, next_header
        yield header, data[pos:stop]


def _read_header(raw_bytes: bytes, is_gzip: bool) -> bytes | None:
    try:
        header = (
            zlib.decompressobj(wbits=31).decompress(raw_bytes, _HEAD_BYTES)
            if is_gzip
            else raw_bytes
        )
    except zlib.error:
        header = _inflate_until_error(raw_bytes)
    return header if _VERSION.match(header) else None


def _inflate_until_error(member: bytes) -> bytes:
    """Decompress a gzip member, returning the partial output if an error occurs."""
    decompressor = zlib.decompressobj(wbits=31)
    output = b""
    try:
        for offset in range(len(member)):
            output += decompressor.decompress(member[offset : offset + 1])
    except zlib.error:
        pass
    return output
