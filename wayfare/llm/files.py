"""Binary files that executors write to and read from a shared folder.

Spark has no sink for binary formats, so tasks open the files themselves,
through any file system that pyarrow knows by its address (local or mounted
folders, HDFS, object stores). A task gives each file a new name and returns
that name with its rows: what a failed or repeated attempt left behind is
never listed, and so never read.
"""

from __future__ import annotations

import uuid

from pyarrow import NativeFile
from pyarrow.fs import FileSystem


def new_file(folder: str, suffix: str) -> tuple[NativeFile, str]:
    """Open a file with an unused name in ``folder``; returns it and its name."""
    system, path = FileSystem.from_uri(folder)
    system.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    return system.open_output_stream(f"{path}/{name}", compression=None), name


def remove_folder(folder: str) -> None:
    """Delete an intermediate table; only for folders that the caller made in
    this run and that no later step reads."""
    system, path = FileSystem.from_uri(folder)
    system.delete_dir(path)


def open_file(folder: str, name: str) -> NativeFile:
    """Open a file of ``folder`` for reading at any position."""
    system, path = FileSystem.from_uri(folder)
    return system.open_input_file(f"{path}/{name}")
