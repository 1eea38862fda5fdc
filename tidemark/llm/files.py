"""Writing files of a format of our own from tasks."""

from __future__ import annotations

import uuid

from pyarrow import fs


def new_folder(folder: str) -> None:
    """Make ``folder``, which stays empty if no task has anything to write."""
    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path)


def write_once(folder: str, name: str, content: bytes) -> None:
    """Put ``content`` at ``folder/name``, whole or not at all.

    A task that is run again, or twice at the same time, replaces the file by an
    equal one; one that dies leaves only a hidden part that readers skip.
    """
    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path)
    part = f"{path}/.{name}.{uuid.uuid4().hex}"
    with system.open_output_stream(part) as out:
        out.write(content)
    system.move(part, f"{path}/{name}")
