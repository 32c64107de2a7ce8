"""Read-only access to SQLite files on shared storage, without copying them to memory or local disk.

SQLite opens locally mounted files directly. For other storage, a virtual file system (VFS) that only supports
byte-range reads is registered through the SQLite C API, so a query fetches only the pages it needs.
"""

from __future__ import annotations

import _sqlite3
import ctypes
import functools
import sqlite3
import urllib.parse
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager

import pyarrow as pa
from pyarrow import fs

# SQLite pages are aligned and at most 64 KiB, so a page never spans two blocks.
_BLOCK_BYTES = 512 << 10
_MAX_CACHED_BLOCKS = 16

# Result codes: SQLITE_OK, SQLITE_NOTFOUND, SQLITE_IOERR_READ and SQLITE_IOERR_SHORT_READ.
_OK = 0
_NOT_FOUND = 12
_READ_FAILED = 266
_SHORT_READ = 522


@contextmanager
def connect(system: fs.FileSystem, name: str) -> Iterator[sqlite3.Connection]:
    """Open a read-only connection. The file must not be modified while the connection is open."""
    if isinstance(system, fs.LocalFileSystem):
        with closing(
            sqlite3.connect(
                f"file:{urllib.parse.quote(name)}?immutable=1&mode=ro", uri=True
            )
        ) as connection:
            yield connection
        return
    with system.open_input_file(name) as file, _mount_vfs(file) as vfs_name:
        with closing(
            sqlite3.connect(
                f"file:/{vfs_name}?vfs={vfs_name}&immutable=1&mode=ro", uri=True
            )
        ) as connection:
            connection.execute("PRAGMA temp_store = MEMORY")
            yield connection


@contextmanager
def _mount_vfs(file: pa.NativeFile) -> Iterator[str]:
    """Yield the name of a VFS that maps every path to ``file``. The first storage error is re-raised on exit."""
    size, errors = file.size(), []

    @functools.lru_cache(_MAX_CACHED_BLOCKS)
    def read_block(start: int) -> bytes:
        return (
            file.read_at(min(_BLOCK_BYTES, size - start), start)
            if start < size
            else b""
        )

    def read(_handle: int, buffer: int, count: int, offset: int) -> int:
        offset_in_block = offset % _BLOCK_BYTES
        try:
            data = read_block(offset - offset_in_block)[
                offset_in_block : offset_in_block + count
            ]
        except BaseException as error:
            errors.append(error)
            return _READ_FAILED
        ctypes.memmove(buffer, data.ljust(count, b"\0"), count)
        return _OK if len(data) == count else _SHORT_READ

    try:
        with _register_vfs(_build_io_methods(read, size)) as name:
            yield name
    finally:
        if errors:
            raise errors[0]


def _build_io_methods(
    read: Callable[[int, int, int, int], int], size: int
) -> ctypes.Structure:
    """Build a version 1 ``sqlite3_io_methods`` struct. Writes and locks are no-ops because the file is immutable."""

    def get_file_size(_handle: int, size_out: ctypes._Pointer) -> int:
        size_out[0] = size
        return _OK

    noop = _make_callback(lambda _handle: _OK)
    methods = {
        "version": ctypes.c_int(1),
        "close": noop,
        "read": _make_callback(read, ctypes.c_void_p, ctypes.c_int, ctypes.c_int64),
        **dict.fromkeys(("write", "truncate", "sync"), noop),
        "file_size": _make_callback(get_file_size, ctypes.POINTER(ctypes.c_int64)),
        **dict.fromkeys(("lock", "unlock", "check_reserved_lock"), noop),
        "file_control": _make_callback(lambda _handle: _NOT_FOUND),
        **dict.fromkeys(("sector_size", "device_characteristics"), noop),
    }
    return _make_struct_type({name: type(method) for name, method in methods.items()})(
        **methods
    )


@contextmanager
def _register_vfs(methods: ctypes.Structure) -> Iterator[str]:
    """Register a version 1 copy of the default ``sqlite3_vfs`` that uses ``methods`` for I/O, and yield its name."""
    void_p = ctypes.c_void_p
    c_int = ctypes.c_int
    name = uuid.uuid4().hex

    def open_file(
        _vfs: int,
        _path: int,
        handle: ctypes._Pointer,
        flags: int,
        out_flags: ctypes._Pointer,
    ) -> int:
        handle[0] = ctypes.addressof(methods)
        if out_flags:
            out_flags[0] = flags
        return _OK

    open_callback = _make_callback(
        open_file, void_p, ctypes.POINTER(void_p), c_int, ctypes.POINTER(c_int)
    )
    fields = {
        "version": c_int,
        "handle_bytes": c_int,
        "path_bytes": c_int,
        "next": void_p,
    }
    fields |= {
        "name": ctypes.c_char_p,
        "data": void_p,
        "open": type(open_callback),
        "other_methods": void_p * 11,
    }
    library = ctypes.CDLL(getattr(_sqlite3, "__file__", None))
    library.sqlite3_vfs_find.restype = ctypes.POINTER(
        vfs_type := _make_struct_type(fields)
    )
    vfs = vfs_type.from_buffer_copy(library.sqlite3_vfs_find(None).contents)
    vfs.version, vfs.next, vfs.name, vfs.open = 1, None, name.encode(), open_callback
    library.sqlite3_vfs_register(ctypes.byref(vfs), 0)
    try:
        yield name
    finally:
        library.sqlite3_vfs_unregister(ctypes.byref(vfs))


def _make_callback(
    function: Callable[..., int], *arg_types: type
) -> Callable[..., int]:
    return ctypes.CFUNCTYPE(ctypes.c_int, ctypes.c_void_p, *arg_types)(function)


def _make_struct_type(fields: dict[str, type]) -> type[ctypes.Structure]:
    return type("Layout", (ctypes.Structure,), {"_fields_": list(fields.items())})
