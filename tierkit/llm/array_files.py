"""Files that tasks write to a shared folder for other tasks: whole files, and arrays to map into memory."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO

import numpy as np


def _local(folder: str) -> str | None:
    """The folder as a path of this machine's file tree, or None for other file systems."""
    path = folder.removeprefix("file://").removeprefix("file:")
    return None if "://" in path else path


def _remote(folder: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


@contextmanager
def store_whole(folder: str, name: str) -> Iterator[BinaryIO]:
    """Opens a file for writing that appears whole or not at all, so a repeated task does no harm."""
    draft = f".{name}-{uuid.uuid4().hex}"
    path = _local(folder)
    if path is not None:
        os.makedirs(path, exist_ok=True)
        with open(f"{path}/{draft}", "wb") as out:
            yield out
        os.replace(f"{path}/{draft}", f"{path}/{name}")
        return
    filesystem, root = _remote(folder)
    filesystem.create_dir(root, recursive=True)
    with filesystem.open_output_stream(f"{root}/{draft}") as out:
        yield out
    filesystem.move(f"{root}/{draft}", f"{root}/{name}")


def open_stored(folder: str, name: str) -> BinaryIO:
    """Opens a stored file for reading at any place."""
    path = _local(folder)
    if path is not None:
        return open(f"{path}/{name}", "rb")
    filesystem, root = _remote(folder)
    return filesystem.open_input_file(f"{root}/{name}")


def save_array(folder: str, name: str, values: np.ndarray) -> None:
    """Stores one array."""
    with store_whole(folder, f"{name}.npy") as out:
        np.save(out, values)


def map_array(folder: str, name: str) -> np.ndarray:
    """Maps a stored array into memory.

    From a store that is no file tree the array is first copied to a temporary file, which is
    unlinked once it is mapped, so that nothing stays behind when the worker ends.
    """
    path = _local(folder)
    if path is not None:
        return np.load(f"{path}/{name}.npy", mmap_mode="r")
    filesystem, root = _remote(folder)
    handle, copy = tempfile.mkstemp()
    try:
        with os.fdopen(handle, "wb") as out, filesystem.open_input_stream(f"{root}/{name}.npy") as data:
            while part := data.read(1 << 24):
                out.write(part)
        return np.load(copy, mmap_mode="r")
    finally:
        os.unlink(copy)
