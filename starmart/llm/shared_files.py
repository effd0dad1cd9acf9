"""Files in shared storage, opened inside tasks."""

from __future__ import annotations

from pyarrow import fs


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds ``path``, and the path inside it.

    Takes the paths that Spark does: plain ones, ``file:/...``, ``hdfs://``, ``viewfs://``,
    ``s3a://`` and ``gs://``. A plain path must lead to storage that all machines share.
    """
    if path.startswith("file:"):
        path = "/" + path[5:].lstrip("/")
    return fs.FileSystem.from_uri("s3" + path[3:] if path.startswith("s3a:") else path)
