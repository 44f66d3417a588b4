"""Executor-side helpers for listing folders and reading files in the drop folder."""

import os
import posixpath
from collections.abc import Iterator

from pyarrow import fs

from schemewatch.storage.files import resolve_arrow_path


def _iter_entries(file_system: fs.FileSystem, folder: str) -> Iterator[fs.FileInfo]:
    """Yield a folder's entries. Local folders are listed lazily, other stores eagerly (see `inventory` for those)."""
    if isinstance(file_system, fs.LocalFileSystem):
        with os.scandir(folder) as entries:
            yield from (file_system.get_file_info(entry.path) for entry in entries)
    else:
        yield from file_system.get_file_info(fs.FileSelector(folder))


def list_folder(root: str, folder: str) -> Iterator[dict]:
    """List a folder's files and subfolders non-recursively. Timestamps are in UTC."""
    file_system, base_path = resolve_arrow_path(root)
    for entry in _iter_entries(file_system, posixpath.join(base_path, folder)):
        if entry.type in (fs.FileType.File, fs.FileType.Directory):
            yield {
                "file_path": posixpath.join(folder, entry.base_name),
                "received_at": entry.mtime and entry.mtime.replace(tzinfo=None),
                "size_bytes": entry.size,
                "is_folder": not entry.is_file,
            }


def read_file(root: str, file_path: str) -> Iterator[dict]:
    """Yield a file's bytes. A file deleted after listing is read as empty, so it is logged as unreadable."""
    file_system, base_path = resolve_arrow_path(root)
    try:
        with file_system.open_input_file(
            posixpath.join(base_path, file_path)
        ) as stream:
            content = stream.read()
    except FileNotFoundError:
        content = b""
    yield {"file_bytes": content}
