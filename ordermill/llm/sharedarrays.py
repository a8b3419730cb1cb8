"""Sorted numpy arrays that tasks write to the shared folder and other tasks map into memory.

A task writes each array to a new file and returns its path; only paths that Spark
hands back are read later, so a lost or repeated task leaves at most an unread file.
"""

from __future__ import annotations

import tempfile
import uuid

import numpy as np
from pyarrow import fs


def write_array(folder: str, values: np.ndarray) -> str:
    """Write ``values`` to a new file in ``folder`` and return its path."""
    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path, recursive=True)
    name = uuid.uuid4().hex
    with system.open_output_stream(f"{path}/{name}") as out:
        out.write(np.ascontiguousarray(values).data if len(values) else b"")
    return f"{folder}/{name}"


def map_array(uri: str, dtype: str) -> np.ndarray:
    """The array at ``uri``, mapped read-only. A remote file is first copied to an unnamed local one."""
    system, path = fs.FileSystem.from_uri(uri)
    if not system.get_file_info(path).size:
        return np.zeros(0, dtype)
    if isinstance(system, fs.LocalFileSystem):
        return np.memmap(path, dtype, mode="r")
    copy = tempfile.TemporaryFile()
    with system.open_input_stream(path) as source:
        while block := source.read(1 << 24):
            copy.write(block)
    copy.flush()
    return np.memmap(copy, dtype, mode="r")


class Tally:
    """Counts of 64-bit keys, kept sorted; full once it holds ``limit`` keys."""

    def __init__(self, limit: int = 4_000_000):
        self.limit = limit
        self.clear()

    def clear(self) -> None:
        self.keys, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self._new: list[tuple[np.ndarray, np.ndarray]] = []
        self._waiting = 0

    def add(self, keys: np.ndarray, counts: np.ndarray | None = None) -> None:
        keys, counts = total(keys, np.ones(len(keys), np.int64) if counts is None else counts)
        self._new.append((keys, counts))
        self._waiting += len(keys)
        if self._waiting > max(self.limit // 4, len(self.keys)):
            self.settle()

    def settle(self) -> None:
        if self._new:
            parts = [(self.keys, self.counts), *self._new]
            self.keys, self.counts = total(np.concatenate([k for k, _ in parts]), np.concatenate([c for _, c in parts]))
            self._new, self._waiting = [], 0

    @property
    def full(self) -> bool:
        return len(self.keys) >= self.limit


def total(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys with their summed counts."""
    if not len(keys):
        return keys.astype(np.uint64), counts.astype(np.int64)
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[first], np.add.reduceat(counts[order], first)
