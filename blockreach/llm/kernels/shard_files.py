"""The token file format. A file is a sequence of independently decodable shards.

All numbers are little-endian. The layout of a shard is::

    header     "RPG2", then as uint32: CRC-32 of the rest, bits per symbol, first rule, documents, rules, symbols
    doc_ids    int64 per document, 0 for a null id
    doc_ends   uint32 per document: its end offset within the shard, in tokens
    lengths    uint32 per rule: its expanded length, in tokens
    low_bits   uint16 per symbol: two for each rule, followed by the sequence
    high_bits  one bit plane per remaining symbol bit, lowest first, bit-packed with the most significant bit first
    null_ids   one byte per document, 1 if its id is null
"""

from __future__ import annotations

import itertools
import math
import operator
import posixpath
import struct
import uuid
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from blockreach.kernels import arrays, storage
from blockreach.llm.kernels import encoding, grammar, words

_MAGIC = b"RPG2"
_LOW_BITS = 16
_PREAMBLE_FORMAT = "<4sI"
_COUNTS_FORMAT = "<5I"


class Shard(NamedTuple):
    """A group of complete documents whose tokens are compressed into a single grammar."""

    doc_ids: pa.Array
    doc_ends: np.ndarray
    tokens: grammar.Grammar


def write_file(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    tokenizer: str,
    by_word: bool,
    end_id: int,
    shard_tokens: int,
) -> Iterator[pa.RecordBatch]:
    """Write one task's documents to a token file and yield the index rows for its shards.

    Each attempt uses a unique file name, so a retried task cannot corrupt the file that the index references.
    """
    shards = _build_shards(
        batches, encoding.Encoder(tokenizer, by_word), end_id, shard_tokens
    )
    for part, group in itertools.groupby(shards, operator.itemgetter(0)):
        yield _write_part((shard for _, shard in group), folder, part)


def read_shards(
    batches: Iterator[pa.RecordBatch], folder: str, packed: bool
) -> Iterator[pa.RecordBatch]:
    """Read the token range ``[low, high)`` of each index row's shard and yield ``start`` and ``ids`` per document."""
    fs, path = storage.resolve_filesystem(folder)
    for entry in itertools.chain.from_iterable(batch.to_pylist() for batch in batches):
        with fs.open_input_file(posixpath.join(path, entry["file"])) as file:
            shard = unpack(file.read_at(entry["n_bytes"], entry["offset"]))
        ids = grammar.expand(shard.tokens, entry["low"], entry["high"])
        bounds = np.append(0, shard.doc_ends).clip(entry["low"], entry["high"])
        doc_indices = np.flatnonzero(np.diff(bounds))
        sizes = np.diff(bounds)[doc_indices]
        doc_tokens = (
            arrays.binary(ids.astype("<u4"), 4 * sizes)
            if packed
            else arrays.nest(pa.array(ids, "int32"), sizes)
        )
        start = entry["start"] + bounds[doc_indices]
        yield pa.record_batch(
            {
                "doc_id": shard.doc_ids.take(doc_indices),
                "start": start,
                "ids": doc_tokens,
            }
        )


def pack(shard: Shard) -> bytes:
    """Serialize a shard to bytes."""
    first_rule, rules, lengths, sequence = shard.tokens
    symbols = np.append(rules, sequence)
    bits = max((first_rule + len(rules) - 1).bit_length(), _LOW_BITS)
    high_bits = np.packbits(
        np.array([symbols >> bit & 1 for bit in range(_LOW_BITS, bits)], bool)
    )
    counts = (bits, first_rule, len(shard.doc_ids), len(rules), len(sequence))
    columns = (
        shard.doc_ids.fill_null(0),
        shard.doc_ends,
        lengths,
        symbols,
        high_bits,
        shard.doc_ids.is_null(),
    )
    sections = (
        np.asarray(column).astype(dtype).tobytes()
        for column, (dtype, _) in zip(columns, _section_layout(*counts))
    )
    body = b"".join([struct.pack(_COUNTS_FORMAT, *counts), *sections])
    return struct.pack(_PREAMBLE_FORMAT, _MAGIC, zlib.crc32(body)) + body


def unpack(data: bytes) -> Shard:
    """Deserialize a shard written by ``pack``. Raises ``ValueError`` if the data is corrupt."""
    preamble = data[: struct.calcsize(_PREAMBLE_FORMAT)]
    body = data[struct.calcsize(_PREAMBLE_FORMAT) :]
    if preamble != struct.pack(_PREAMBLE_FORMAT, _MAGIC, zlib.crc32(body)):
        raise ValueError(
            "a token shard is damaged: its bytes do not match its checksum"
        )
    counts = struct.unpack_from(_COUNTS_FORMAT, body)
    offset = struct.calcsize(_COUNTS_FORMAT)
    columns = []
    for dtype, count in _section_layout(*counts):
        columns.append(np.frombuffer(body, dtype, count, offset).copy())
        offset += columns[-1].nbytes
    doc_ids, doc_ends, lengths, low_bits, high_bits, null_ids = columns
    symbols = low_bits.astype(np.uint32)
    n_planes = counts[0] - _LOW_BITS
    for bit, plane in enumerate(
        np.unpackbits(high_bits, count=n_planes * len(symbols)).reshape(
            n_planes, len(symbols)
        )
    ):
        symbols |= plane.astype(np.uint32) << _LOW_BITS + bit
    rules, sequence = np.split(symbols, [2 * len(lengths)])
    tokens = grammar.Grammar(counts[1], rules.reshape(-1, 2), lengths, sequence)
    return Shard(pa.array(doc_ids, mask=null_ids), doc_ends.astype(np.int64), tokens)


def _section_layout(
    bits: int, first_rule: int, n_docs: int, n_rules: int, sequence_len: int
) -> list[tuple[str, int]]:
    """Return the dtype and length of each shard section, given the header fields."""
    n_symbols = 2 * n_rules + sequence_len
    high_bytes = math.ceil((bits - _LOW_BITS) * n_symbols / 8)
    return [
        ("<i8", n_docs),
        ("<u4", n_docs),
        ("<u4", n_rules),
        ("<u2", n_symbols),
        ("u1", high_bytes),
        ("?", n_docs),
    ]


def _write_part(shards: Iterator[Shard], folder: str, part: int) -> pa.RecordBatch:
    (fs, path), file_name, entries = (
        storage.resolve_filesystem(folder),
        f"tokens-{part:06d}-{uuid.uuid4().hex}.rpg",
        [],
    )
    fs.create_dir(path)
    with fs.open_output_stream(posixpath.join(path, file_name)) as file:
        for shard in shards:
            offset, ids = file.tell(), shard.doc_ids
            entries.append(
                (
                    part,
                    offset,
                    file.write(pack(shard)),
                    ids[0].as_py(),
                    ids[-1].as_py(),
                    shard.doc_ends[-1],
                )
            )
    columns = [pa.array(column, pa.int64()) for column in zip(*entries)]
    column_names = [
        "file",
        "part",
        "offset",
        "n_bytes",
        "first_doc_id",
        "last_doc_id",
        "n_tokens",
    ]
    return pa.record_batch(
        [pa.array([file_name] * len(entries)), *columns], column_names
    )


def _build_shards(
    batches: Iterator[pa.RecordBatch],
    encoder: encoding.Encoder,
    end_id: int,
    shard_tokens: int,
) -> Iterator[tuple[int, Shard]]:
    """Tokenize documents and yield ``(part, shard)`` pairs. Each chunk is split evenly to avoid undersized shards."""
    for rows in (
        batch[chunk] for batch in batches for chunk in words.iter_chunks(batch["text"])
    ):
        ids, counts = encoder.encode(rows["text"])
        ids = np.insert(ids, np.cumsum(counts), end_id)
        bounds = np.append(0, np.cumsum(counts + 1))
        pa.default_memory_pool().release_unused()
        for doc_slice in arrays.bounded_slices(
            counts + 1, math.ceil(len(ids) / math.ceil(len(ids) / shard_tokens))
        ):
            low = bounds[doc_slice.start]
            high = bounds[doc_slice.stop]
            shard = Shard(
                rows["doc_id"][doc_slice],
                bounds[1:][doc_slice] - low,
                grammar.compress(ids[low:high]),
            )
            yield rows["part"][0].as_py(), shard
