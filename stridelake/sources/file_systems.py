"""Listing and reading files inside tasks, through Arrow's local, HDFS and cloud file systems."""

import os
import re
from collections.abc import Iterator
from pathlib import PurePath
from typing import NamedTuple
from urllib.parse import quote

from pyarrow import fs

from stridelake.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Hadoop's schemes that Arrow knows under another name.
_SCHEME_ALIASES = {"s3a": "s3", "s3n": "s3"}


class Entry(NamedTuple):
    """A file or folder. Object stores give no time for folders."""

    name: str
    is_folder: bool
    size_bytes: int | None
    modified_ns: int | None


def get_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a ``folders.resolved`` path, and the path on it."""
    scheme, host, path = re.fullmatch(r"([^:]+):(//[^/]*)?(.*)", uri, re.DOTALL).groups(
        ""
    )
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(
        f"{_SCHEME_ALIASES.get(scheme, scheme)}:{host}{quote(path)}"
    )


def entries(system: fs.FileSystem, folder: str) -> Iterator[Entry]:
    """What lies directly in a folder, whatever its name or size; nothing in an absent one."""
    for info in system.get_file_info(fs.FileSelector(folder, allow_not_found=True)):
        if info.type in (fs.FileType.File, fs.FileType.Directory):
            try:
                name = info.base_name
            except UnicodeDecodeError as fault:
                name = fault.object.decode(errors="replace")
            yield Entry(name, not info.is_file, info.size, info.mtime_ns)


def is_symlink_cycle(system: fs.FileSystem, folder: str) -> bool:
    """Whether symbolic links have led a path to a folder that it has already come through."""
    is_local = isinstance(system, fs.LocalFileSystem)
    return is_local and os.path.realpath(folder) in map(
        os.path.realpath, PurePath(folder).parents
    )


def read_bytes(system: fs.FileSystem, path: str) -> bytes:
    with system.open_input_stream(path, compression=None) as source:
        return source.read()
