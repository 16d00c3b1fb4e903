"""Flat files in the shared folder, written and read by byte range inside tasks."""

from __future__ import annotations

import uuid

from pyarrow import fs


def new_file(folder: str, ending: str) -> str:
    """A name that no other task attempt uses, in ``folder``, which is made if need be."""
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    return f"{folder.rstrip('/')}/{uuid.uuid4().hex}{ending}"


def open_output(file: str):
    store, path = fs.FileSystem.from_uri(file)
    return store.open_output_stream(path, compression=None)


def open_input(file: str):
    store, path = fs.FileSystem.from_uri(file)
    return store.open_input_file(path)
