"""Binary files that tasks write to and read from shared storage."""

from __future__ import annotations

import re
import uuid

import pyarrow as pa
from pyarrow import fs


def located(path: str) -> tuple[fs.FileSystem, str]:
    """The store that holds a path, and the path inside it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", path))


def new_file(folder: str, ending: str) -> str:
    """A name nobody else uses: a task that runs twice leaves two files, of which one is listed."""
    return f"{folder}/{uuid.uuid4().hex}{ending}"


def create(path: str) -> pa.NativeFile:
    """Open a new file for writing, in any store pyarrow reaches, and make its folder."""
    system, place = located(path)
    system.create_dir(place.rpartition("/")[0], recursive=True)
    return system.open_output_stream(place, compression=None)


def read(path: str) -> pa.NativeFile:
    """Open a file for reading from its first byte on."""
    system, place = located(path)
    return system.open_input_stream(place, compression=None)


def random_access(path: str, whole: bool = False) -> pa.NativeFile:
    """Open a file for reading at any place; the ``whole`` file is fetched in one go."""
    system, place = located(path)
    source = system.open_input_file(place)
    return pa.BufferReader(source.read_buffer()) if whole else source
