"""Files that tasks write to, and read from, a folder shared by the whole cluster.

Every file gets a name of its own, so a task that runs twice never writes over
the first run's file; only files named in a committed table count.
"""

from __future__ import annotations

import re
import uuid

import pyarrow as pa
from pyarrow import fs


def _locate(uri: str) -> tuple[fs.FileSystem, str]:
    if "://" not in uri:
        uri = re.sub(r"^(file:)?/+", "file:///", uri)
    return fs.FileSystem.from_uri(uri)


def create(folder: str, suffix: str) -> tuple[str, pa.NativeFile]:
    """Open a new file in ``folder``: (its URI, stream)."""
    uri = f"{folder.rstrip('/')}/{uuid.uuid4().hex}{suffix}"
    system, path = _locate(uri)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    return uri, system.open_output_stream(path, compression=None)


def open_random(uri: str) -> pa.NativeFile:
    """Open a file for reads at any offset; a local one is mapped into memory, so that arrays need no copy."""
    system, path = _locate(uri)
    return pa.memory_map(path) if isinstance(system, fs.LocalFileSystem) else system.open_input_file(path)
