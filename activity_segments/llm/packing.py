"""Pack token sequences into training windows of several lengths.

Every document is tokenised once. Its full windows stand alone; what is left is
routed to the shortest context tier (a power of two) that holds it. Windows are
packed tier by tier from the longest down: the longest remaining text opens a
window, and the shortest ones fill its gap, the last of them cut to fit. What a
task has left at its end is cut into windows of power-of-two length, which
need no padding. The windows are dealt to training steps so that every step
gets its share of each tier.

Packing runs inside the tasks that read the documents, over a bounded number of
tokens at a time. Nothing is shuffled, and a task that is run again gives the
same windows.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

WINDOW = 1024
#: Tokens packed together: bounds the memory of a task.
BLOCK_TOKENS = 1 << 22
#: Tokens in one training step.
STEP_TOKENS = 1 << 16
PIECES = (
    "doc_id long, start long, length long, token_ids binary, doc_tokens long, "
    "sequence_id long, offset long, sequence_tokens long, step_id long"
)


class Encoder:
    """Byte-level BPE ids of whole texts, with the ids of repeated words remembered.

    The vocabulary splits a text before every single space between two visible
    characters, so the parts between such spaces can be encoded on their own.
    The first word and the new ones are encoded in one go; every word but the first
    begins with a space and holds no other, so its ids begin at the one whose bytes do.
    Texts with other runs of white space or special tokens go to the tokenizer whole.
    """

    MOST_WORDS = 1_500_000

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab()
        self.begins_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        # A byte-level vocabulary writes the space as this letter.
        self.begins_word[[i for token, i in vocabulary.items() if token.startswith("\u0120")]] = True
        self.known: dict[str, bytes] = {}
        """Ids of words after a space. Words with white space at an end are never kept."""

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4")

    def encode(self, text: str) -> np.ndarray:
        """The ids as unsigned 32-bit numbers."""
        first, *words = text.split(" ")
        known = self.known
        found = list(map(known.get, words))
        new = list(dict.fromkeys(w for w, ids in zip(words, found) if ids is None)) if None in found else []
        if any(not w or w[0].isspace() or w[-1].isspace() for w in (first, *new)) or any(s in text for s in self.special):
            return self._ids(text)
        if len(known) + len(new) > self.MOST_WORDS:
            known.clear()
            new = list(dict.fromkeys(words))
        ids = self._ids(" ".join([first, *new]))
        starts = (4 * np.flatnonzero(self.begins_word[ids])).tolist()
        encoded, ends = ids.tobytes(), [*starts[1:], 4 * len(ids)]
        if new:
            known.update(zip(new, (encoded[a:b] for a, b in zip(starts, ends)), strict=True))
            found = map(known.__getitem__, words)
        return np.frombuffer(b"".join([encoded[: starts[0]] if new else encoded, *found]), dtype="<u4")


def pack_lengths(lengths: list[int], window: int = WINDOW) -> list[list[tuple[int, int, int]]]:
    """Cut and pack texts of the given lengths; each sequence is a list of (text, start, length).

    Every token lies in exactly one piece. Sequences are ``window`` long or a
    power of two below it.
    """
    sequences, tails = [], []
    for text, length in enumerate(lengths):
        full = length - length % window
        sequences += [[(text, start, window)] for start in range(0, full, window)]
        if length > full:
            tails.append((text, full, length - full))
    tails.sort(key=lambda piece: (-piece[2], piece[0]))
    left = deque(tails)
    while left:
        text, start, length = left.popleft()
        tier = 1 << (length - 1).bit_length()
        sequence, room = [(text, start, length)], tier - length
        while room and left:
            text, start, length = left.pop()
            taken = min(room, length)
            sequence.append((text, start, taken))
            room -= taken
            if taken < length:
                left.append((text, start + taken, length - taken))
        if room:
            sequences += _powers(sequence, tier - room)
        else:
            sequences.append(sequence)
    return sequences


def _powers(pieces: list[tuple[int, int, int]], total: int) -> list[list[tuple[int, int, int]]]:
    """Cut a sequence into sequences whose lengths are powers of two."""
    rest, out = deque(pieces), []
    for bit in reversed(range(total.bit_length())):
        if not total >> bit & 1:
            continue
        room, sequence = 1 << bit, []
        while room:
            text, start, length = rest.popleft()
            taken = min(room, length)
            sequence.append((text, start, taken))
            room -= taken
            if taken < length:
                rest.appendleft((text, start + taken, length - taken))
        out.append(sequence)
    return out


_encoders: dict[str, Encoder] = {}


def _pack(batches: Iterator[pa.RecordBatch], tokenizer: str, window: int) -> Iterator[pa.RecordBatch]:
    if tokenizer not in _encoders:
        _encoders[tokenizer] = Encoder(tokenizer)
    encoder = _encoders[tokenizer]
    base = TaskContext.get().partitionId() << 36
    made, steps = 0, 0
    names = [field.strip().split()[0] for field in PIECES.split(",")]

    def packed(ids: list, texts: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        nonlocal made, steps
        sequences = pack_lengths([len(t) for t in texts], window)
        sequences.sort(key=lambda s: -sum(p[2] for p in s))
        share = max(1, -(-sum(map(len, texts)) // STEP_TOKENS))
        rows = []
        for at, sequence in enumerate(sequences):
            offset, total = 0, sum(p[2] for p in sequence)
            for text, start, length in sequence:
                cut = texts[text][start : start + length].tobytes()
                rows.append((ids[text], start, length, cut, len(texts[text]), base + made, offset, total, base + steps + at % share))
                offset += length
            made += 1
            if len(rows) >= 4096 or at == len(sequences) - 1:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.binary() if n == "token_ids" else pa.int64()) for n, c in zip(names, zip(*rows))], names=names
                )
                rows = []
        steps += share

    ids, texts, held = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            texts.append(np.append(encoder.encode(text.as_py() or ""), np.uint32(0)).astype("<u4"))
            ids.append(doc_id)
            held += len(texts[-1])
            if held >= BLOCK_TOKENS:
                yield from packed(ids, texts)
                ids, texts, held = [], [], 0
    if texts:
        yield from packed(ids, texts)


def pack_documents(docs: DataFrame, tokenizer: str, window: int = WINDOW) -> DataFrame:
    """Pack ``docs(doc_id, text)`` into sequences of at most ``window`` tokens.

    One row per piece of a document. ``tokenizer`` is the path of a byte-level
    BPE file on every machine; id 0 ends each document, and a null or empty
    text is that id alone. ``start`` counts the ids of the document before the
    piece, ``offset`` those of the sequence. ``token_ids`` holds little-endian
    32-bit ids. ``step_id`` names the training step. Repeated rows are packed
    as often as they occur.
    """
    return docs.select(docs["doc_id"].cast("long"), "text").mapInArrow(lambda batches: _pack(batches, tokenizer, window), PIECES)
