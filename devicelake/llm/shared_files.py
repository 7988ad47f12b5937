"""Binary files in the shared folder, written and read inside Spark tasks.

Every attempt of a task writes a file of its own and returns its name with its rows, so a
retried or repeated task never spoils a file that others read; what a lost attempt leaves
behind is named by no row.
"""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext


def _opened(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:"):
        path = "/" + path[len("file:") :].lstrip("/")
    return fs.FileSystem.from_uri(path)


def new_file(folder: str, ending: str) -> tuple[str, pa.NativeFile]:
    """Path and output stream of a new file in ``folder`` for this attempt of the task."""
    path = f"{folder}/part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex[:12]}{ending}"
    system, local = _opened(path)
    system.create_dir(local.rpartition("/")[0], recursive=True)
    return path, system.open_output_stream(local, compression=None, buffer_size=1 << 20)


def read_file(path: str) -> pa.NativeFile:
    """A seekable input of a file that :func:`new_file` named."""
    system, local = _opened(path)
    return system.open_input_file(local)
