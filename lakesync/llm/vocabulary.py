"""Byte-level BPE vocabularies as stored in a ``tokenizer.json`` file."""

from __future__ import annotations

import json
from dataclasses import dataclass
from pathlib import Path

#: Splits text before any merge: contractions, words, numbers, other signs, white space.
SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"""
    r"""|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"""
)


def byte_of_char() -> dict[str, int]:
    """The letters in which vocabulary files spell bytes: printable Latin-1 as itself, the rest from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@dataclass(frozen=True)
class Vocabulary:
    ids: dict[bytes, int]
    merges: list[tuple[bytes, bytes]]
    special: dict[str, int]

    @classmethod
    def from_file(cls, path: str) -> Vocabulary:
        stored, byte = json.loads(Path(path).read_text(encoding="utf-8")), byte_of_char()
        model = stored["model"]
        special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        spell = {token: bytes(byte[c] for c in token) for token in model["vocab"] if token not in special}
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        return cls({spell[t]: i for t, i in model["vocab"].items() if t in spell}, [(spell[a], spell[b]) for a, b in merges], special)
