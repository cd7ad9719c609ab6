"""Files on whatever store holds the shared working folder, opened from tasks through Arrow's file systems."""

from __future__ import annotations

import uuid

from pyarrow import fs


def resolve(path: str) -> tuple[fs.FileSystem, str]:
    """(file system, path in it) of a URI or a plain local path."""
    if "://" not in path and path.startswith("file:"):
        path = "file://" + path[len("file:"):]
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


def fresh_name(folder: str, stem: str, suffix: str) -> str:
    """A file name no other attempt of a task uses, so that a repeated or speculative task never overwrites."""
    return f"{folder}/{stem}-{uuid.uuid4().hex[:12]}{suffix}"


def create(path: str):
    store, local = resolve(path)
    store.create_dir(local.rsplit("/", 1)[0], recursive=True)
    return store.open_output_stream(local, compression=None)


def open_input(path: str):
    store, local = resolve(path)
    return store.open_input_file(local)
