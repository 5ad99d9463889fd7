"""Binary files under names of the caller's choice, written by tasks.

Spark's own writers choose file names themselves.  Here a task writes each file
under a temporary name and then renames it, so readers never see half a file, and a
task that runs twice leaves one file per name.  Temporary names lie in a folder of
the run, which ``discard`` removes with whatever lost tasks left behind.
"""

from __future__ import annotations

import uuid

from pyarrow import fs


class NamedFiles:
    """Writes files into ``folder`` on any storage that Arrow reaches by URI.

    Made on the driver and sent to tasks; one object serves one run.
    """

    def __init__(self, folder: str):
        self.folder = folder.rstrip("/")
        self.unfinished = f".unfinished-{uuid.uuid4().hex}"
        self._system = None

    def __getstate__(self):
        return self.__dict__ | {"_system": None}

    def _place(self) -> tuple[fs.FileSystem, str]:
        if self._system is None:
            self._system = fs.FileSystem.from_uri(self.folder)
            system, path = self._system
            system.create_dir(f"{path}/{self.unfinished}", recursive=True)
        return self._system

    def write(self, name: str, content: bytes) -> None:
        """Put ``content`` in place as ``name``, or raise and leave nothing there."""
        if not name or name in (".", "..") or "/" in name or "\0" in name:
            raise ValueError(f"{name!r} cannot name a file")
        system, path = self._place()
        draft = f"{path}/{self.unfinished}/{uuid.uuid4().hex}"
        with system.open_output_stream(draft, compression=None) as out:
            out.write(content)
        system.move(draft, f"{path}/{name}")

    def discard(self) -> None:
        """Remove the run's temporary names; call once all tasks have ended."""
        system, path = self._place()
        system.delete_dir(f"{path}/{self.unfinished}")
