"""Pack tokenized documents into training sequences under several limits at once.

A sequence has three resources: tokens, segments and loss-bearing tokens.  It
takes next whichever waiting document has the largest dot product of what it
needs with what is left, both as shares of the limits.  When none fits whole,
one is cut to fill the sequence.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Documents that wait for a place at any time in one task.
WAITING = 256
#: Words whose ids a task remembers before it starts anew.
REMEMBERED = 1_000_000
_FLUSH_BYTES = 8 << 20
PIECES = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"


class WordIds(dict):
    """Token ids of words, as little-endian 32-bit numbers, worked out on first use.

    For tokenizers that lower-case, drop white space and never join a letter
    with a full stop or comma: a text's ids are those of its words one after
    another.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer, pre_tokenizers

        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        self.spelled = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        # A word of plain small letters can go straight to the model, if this tokenizer gives the same ids that way.
        self.direct = all(self._direct(w) == self._whole(w) for w in ("the", "tokenization", "naïve", "überströmten"))

    def _direct(self, word: str) -> list[int]:
        letters = word if word.isascii() else self.spelled(word)[0][0]
        return [token.id for token in self.model.tokenize(letters)]

    def _whole(self, word: str) -> list[int]:
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        if word[-1:] in (b".", b",") and word[-2:-1].isalpha():  # the tokenizer splits there as well
            packed = self[word[:-1]] + self[word[-1:]]
        else:
            text = word.decode()
            plain = self.direct and text.isalpha() and text.islower() and max(text) < "\u0180"
            packed = np.array(self._direct(text) if plain else self._whole(text), "<u4").tobytes()
        self[word] = packed
        return packed

    def of(self, text: str | None) -> bytes:
        data = (text or "").encode()
        if b"<|" not in data:  # names of special tokens are told apart by case, all else is lower-cased anyway
            data = data.lower()
        return b"".join(map(self.__getitem__, data.split()))


_LATEST: dict[str, WordIds] = {}


def _word_ids(tokenizer_json: str) -> WordIds:
    """The word ids of this process: later tasks go on with what earlier ones worked out."""
    if tokenizer_json not in _LATEST:
        _LATEST.clear()
        _LATEST[tokenizer_json] = WordIds(tokenizer_json)
    return _LATEST[tokenizer_json]


@dataclass(frozen=True)
class Limits:
    """Of one sequence.  ``tokens`` is also the length that a sequence is padded to."""

    tokens: int = 2048
    segments: int = 256
    loss_tokens: int = 2048


class Packer:
    """Fills one sequence after another from a bounded set of waiting documents."""

    def __init__(self, limits: Limits, first_sequence: int):
        self.limits = np.array([limits.tokens, 1e-9 + limits.segments, limits.loss_tokens], float)
        self.sequence = first_sequence
        self.items: list[list] = []  # doc_id, ids, next token, number of prompt tokens
        self.needs = np.zeros((0, 3))

    def _need(self, item: list) -> list[int]:
        total = len(item[1]) // 4
        return [total - item[2], 1, total - max(item[2], item[3])]

    def add(self, doc_id, ids: bytes, prompt_tokens: int) -> Iterator[tuple]:
        """Take in a document; yields pieces as sequences become full."""
        self.items.append([doc_id, ids, 0, prompt_tokens])
        self.needs = np.vstack([self.needs, self._need(self.items[-1])])
        while len(self.items) > WAITING or self.needs[:, 0].sum() > 64 * self.limits[0]:
            yield from self._fill(self.limits[0])

    def finish(self) -> Iterator[tuple]:
        """Place what still waits; the last sequences have lengths that are powers of two and need no padding."""
        while self.items:
            waiting = int(self.needs[:, 0].sum())
            yield from self._fill(self.limits[0] if waiting >= self.limits[0] else 1 << (waiting.bit_length() - 1))

    def _fill(self, tokens: float) -> Iterator[tuple]:
        left, offset = np.array([tokens, *self.limits[1:]]), 0
        while self.items and left[0] >= 1 and left[1] >= 1:
            fits = (self.needs <= left).all(axis=1)
            if fits.any():
                value = np.where(fits, (self.needs / self.limits) @ (left / self.limits), -1.0)
                at = int(np.argmax(value))
                length = int(self.needs[at, 0])
            else:
                free = np.maximum(self.needs[:, 0] - self.needs[:, 2], 0)  # prompt tokens come first
                possible = np.minimum(np.minimum(self.needs[:, 0], left[0]), free + left[2])
                at = int(np.argmax(possible))
                length = int(possible[at])
                if length < 1:
                    break
            item = self.items[at]
            begin, total = item[2], len(item[1]) // 4
            yield item[0], begin, item[1][4 * begin : 4 * (begin + length)], total, self.sequence, offset
            before = self.needs[at].copy()
            item[2] += length
            offset += length
            if item[2] < total:
                self.needs[at] = self._need(item)
                left -= [length, 1, before[2] - self.needs[at, 2]]
            else:
                left -= before
                self.items[at] = self.items[-1]
                self.needs[at] = self.needs[-1]
                self.items.pop()
                self.needs = self.needs[:-1]
        self.sequence += 1


def pack_documents(
    documents: DataFrame, tokenizer_file: str, limits: Limits = Limits(), end_id: int = 1, prompt: str | None = None
) -> DataFrame:
    """Pieces of all ``documents`` (doc_id, text), each with its place in a sequence.

    A document is the ids of the column ``prompt``, if one is named, then those
    of ``text``, then ``end_id``; only ids after the prompt bear loss.  Per
    piece: ``start`` (the document's ids before it), ``ids`` (32-bit, little
    endian), ``doc_tokens``, ``sequence_id`` and ``offset`` in that sequence.
    Every id lies in exactly one piece.  A null text counts as empty and gives
    its end id alone.  Rows stay in their tasks, each of which numbers its own
    sequences; nothing is shuffled.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()
    if min(limits.tokens, limits.segments, limits.loss_tokens) < 1:
        raise ValueError("each limit must be at least 1")
    end = np.array([end_id], "<u4").tobytes()
    names = [f.strip().split()[0] for f in PIECES.split(",")]
    schema = pa.schema([(n, pa.binary() if n == "ids" else pa.int64()) for n in names])

    def run(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        ids, rows, held = _word_ids(tokenizer_json), [], 0
        packer = Packer(limits, TaskContext.get().partitionId() << 40)

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

        for part in batches:
            prompts = part.column("prompt").to_pylist() if prompt else [None] * part.num_rows
            for doc_id, text, before in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist(), prompts):
                lead = ids.of(before)
                for piece in packer.add(doc_id, lead + ids.of(text) + end, len(lead) // 4):
                    rows.append(piece)
                    held += len(piece[2]) + 64
                if held > _FLUSH_BYTES:
                    yield batch()
                    rows, held = [], 0
        rows += packer.finish()
        if rows:
            yield batch()

    columns = [F.col("doc_id").cast("long").alias("doc_id"), "text", *([F.col(prompt).alias("prompt")] if prompt else [])]
    return documents.select(*columns).mapInArrow(run, PIECES)
