"""Byte-pair encoding and decoding by a deterministic automaton over tokens.

The automaton starts with one state in which any byte may follow any other.
Merges are then built in, in order of rank.  The gadget for a merge of A and B
adds an arc AB wherever A and then B could be read, and gives A a new target
state that no longer reads B.  After the last merge the automaton accepts, for
each string of bytes, exactly one way to spell it in tokens: its encoding.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from lakesync.llm.tables import documents
from lakesync.llm.vocabulary import SPLIT, Vocabulary

#: Most distinct pieces of text whose encodings a Python worker keeps.
KEPT_PIECES = 400_000
NEVER = 1 << 60


class Automaton:
    """States are named by the token read last, as every arc with the same label has the same target.

    A state's arcs follow from the gadgets at its right edge.  ``arcs`` is the
    transition table; a cell is worked out when it is first needed.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.ids = dict(vocabulary.ids)
        self.longest = max(map(len, self.ids))
        self.labels = {i: token for token, i in self.ids.items()} | {i: t.encode() for t, i in vocabulary.special.items()}
        self.gadgets: dict[tuple[int, int], int] = {}
        #: For each token its parts at the right and left edge, each with the rank of the merge that ends it.
        self.right = {i: ((i, NEVER),) for token, i in self.ids.items() if len(token) == 1}
        self.left = dict(self.right)
        self.arcs: dict[tuple[int, int], bool] = {}
        for rank, (a, b) in enumerate(vocabulary.merges):
            self.add_gadget(self.ids[a], self.ids[b], self.ids[a + b], rank)
        for token in [t for t, i in self.ids.items() if i not in self.right]:
            del self.ids[token]
        self.arcs.clear()

    def add_gadget(self, a: int, b: int, merged: int, rank: int) -> None:
        """A later merge whose parts can no longer meet, or that spells a known token, adds no arc."""
        if a in self.right and b in self.right and merged not in self.right and self.reads(a, b):
            self.right[merged] = ((merged, NEVER), *((t, min(end, rank)) for t, end in self.right[b]))
            self.left[merged] = ((merged, NEVER), *((t, min(end, rank)) for t, end in self.left[a]))
        self.gadgets[a, b] = rank

    def reads(self, state: int, token: int) -> bool:
        """Whether ``token`` may follow: no gadget joins the edges while both still stand.

        Of a run of equal tokens the first two merge, so the right-hand pair
        gives way to a gadget of its own rank and the left-hand one doesn't.
        """
        gadgets = self.gadgets
        for a, a_ends in self.right[state]:
            for b, b_ends in self.left[token]:
                rank = gadgets.get((a, b))
                if rank is not None and rank < a_ends and rank <= b_ends:
                    return False
        return True

    def encode(self, piece: bytes) -> list[int]:
        """The tokens along the only accepted path, found longest arc first.

        A position is reached by one path at most, so one that leads nowhere is
        never tried again.
        """
        ids, arcs, n = self.ids, self.arcs, len(piece)
        path: list[int] = []
        starts, at, size, dead = [], 0, self.longest, set()
        while at < n:
            size = min(size, n - at)
            while size:
                token = ids.get(piece[at : at + size])
                if token is not None and at + size not in dead:
                    if not path:
                        break
                    key = (path[-1], token)
                    if key not in arcs:
                        arcs[key] = self.reads(*key)
                    if arcs[key]:
                        break
                size -= 1
            if size:
                path.append(token)
                starts.append(at)
                at, size = at + size, self.longest
            else:
                dead.add(at)
                path.pop()
                end, at = at, starts.pop()
                size = end - at - 1
        return path

    def decode(self, ids: list[int]) -> str:
        """The labels of the arcs one after another, as text."""
        return b"".join(map(self.labels.__getitem__, ids)).decode("utf-8", "replace")


class Encoder(dict):
    """Encodings of pieces of text as little-endian 32-bit ids, kept up to a bound."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.automaton = Automaton(vocabulary)
        self.split = regex.compile(SPLIT).findall
        self.special = {t: np.array([i], "<u4").tobytes() for t, i in vocabulary.special.items()}
        self.parts = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")").split if self.special else lambda text: [text]

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(self.automaton.encode(piece.encode()), "<u4").tobytes()
        self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if len(self) > KEPT_PIECES:
            self.clear()
            self.automaton.arcs.clear()
        return b"".join(self.special[p] if p in self.special else b"".join(map(self.__getitem__, self.split(p))) for p in self.parts(text))


_encoders: dict[int, Encoder] = {}


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``doc_id``, ``ids`` (little-endian unsigned 32-bit numbers) and ``decoded`` for every row.

    A null text counts as empty and has no ids.  Special tokens in a text
    become their own ids; none are added.
    """
    return documents(docs).mapInArrow(_encoded(docs, vocabulary, lambda ids, text: (ids, text), [pa.binary(), pa.string()], ["ids", "decoded"]), "doc_id long, ids binary, decoded string")


def digests(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """As ``encode``, but with ``n_tokens`` and the SHA-256 of the ids and of the decoded text."""

    def digest(ids: bytes, text: str) -> tuple[int, str, str]:
        return len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(text.encode()).hexdigest()

    columns = ["n_tokens", "ids_sha256", "decoded_sha256"]
    return documents(docs).mapInArrow(
        _encoded(docs, vocabulary, digest, [pa.int64(), pa.string(), pa.string()], columns),
        "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string",
    )


def _encoded(docs: DataFrame, vocabulary: Vocabulary, result, types: list[pa.DataType], names: list[str]):
    """A batch function that encodes and decodes each text and keeps ``result`` of both."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash((len(shared.value.ids), tuple(shared.value.merges[:64]), tuple(shared.value.merges[-64:])))
        if key not in _encoders:
            _encoders.clear()
            _encoders[key] = Encoder(shared.value)
        encoder = _encoders[key]
        for batch in (b.slice(i, 512) for b in batches for i in range(0, b.num_rows, 512)):
            rows = []
            for text in batch.column("text"):
                ids = encoder.encode(text.as_py() or "")
                rows.append(result(ids, encoder.automaton.decode(np.frombuffer(ids, "<u4").tolist())))
            arrays = [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), types, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *arrays], ["doc_id", *names])

    return run
