"""Binary files on whatever storage the cluster shares.

Tasks write and read whole files by URI (local folders, HDFS, S3, GCS).  Each
attempt writes under a name of its own and reports it, so a repeated task never
touches the file of another attempt.
"""

from __future__ import annotations

import uuid

from pyarrow import fs


def create(folder: str, stem: str, suffix: str):
    """A new file in ``folder``: its URI and an output stream."""
    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path, recursive=True)
    name = f"{stem}-{uuid.uuid4().hex}{suffix}"
    return f"{folder.rstrip('/')}/{name}", system.open_output_stream(f"{path.rstrip('/')}/{name}", compression=None)


def open_input(uri: str):
    """A random-access input file."""
    system, path = fs.FileSystem.from_uri(uri)
    return system.open_input_file(path)
