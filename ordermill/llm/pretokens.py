"""Cut texts into the pieces that byte-level BPE vocabularies encode one by one."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence

import regex

#: The split pattern of the byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of text whose pieces are looked up together.
CHARS = 2_000_000
#: Distinct pieces that a worker remembers.
REMEMBERED = 600_000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class PieceCache:
    """Encodes texts through ``encode``, which gets each distinct new piece once."""

    def __init__(self, encode: Callable[[list[str]], list[bytes]]):
        self.encode = encode
        self.split = regex.compile(PATTERN).findall
        self.known: dict[str, bytes] = {}

    def ids(self, texts: Sequence[str | None]) -> Iterator[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; a null text has none."""
        group: list[list[str]] = []
        size = 0
        for text in texts:
            group.append(self.split(text or ""))
            size += len(text or "")
            if size >= CHARS:
                yield from self._encoded(group)
                group, size = [], 0
        yield from self._encoded(group)

    def _encoded(self, group: list[list[str]]) -> Iterator[bytes]:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = list(set().union(*group) - self.known.keys())
        self.known.update(zip(new, self.encode(new), strict=True))
        for pieces in group:
            yield b"".join(map(self.known.__getitem__, pieces))
