"""Unigram tokenization: the best-scoring way to spell a text with the pieces of a vocabulary.

Pieces lie in a double-array trie.  White space is written as a marker inside
pieces, and characters that no piece covers as their UTF-8 bytes, so any text
can be restored exactly.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from gridtally.llm.columns import append_columns

MARKER = "▁"
#: Words whose pieces a task remembers before it starts anew.
REMEMBERED = 300_000
#: Text that is spelt in one go, and the longest words that are spelt many at a time.
GROUP_CHARS, LONGEST = 1_000_000, 64


class DoubleArrayTrie:
    """Byte strings to numbers.  A node's child for byte b is at ``base[node] + b + 1`` if ``check`` there names the node."""

    def __init__(self, entries: dict[bytes, int]):
        size = 1024
        self.base, self.check, self.value = [0] * size, [-1] * size, [-1] * size
        self.check[0] = 0
        children: dict[bytes, set[int]] = {b"": set()}
        for text in entries:
            for i, byte in enumerate(text):
                children.setdefault(text[:i], set()).add(byte)
        free, roomy, waiting = 257, 257, [(0, b"")]  # lower slots are out of reach for most bytes
        while waiting:
            node, prefix = waiting.pop()
            self.value[node] = entries.get(prefix, -1)
            below = sorted(children.get(prefix, ()))
            if not below:
                continue
            while self.check[free] >= 0:
                free += 1
                self._reserve(free + 300)
            base = (free if len(below) == 1 else roomy) - below[0] - 1
            tries = 0
            while True:
                self._reserve(base + 300)
                if all(self.check[base + b + 1] < 0 for b in below):
                    break
                base, tries = base + 1, tries + 1
            if tries > 20:  # full of gaps that only single children fit
                roomy = base + below[0] + 1
            self.base[node] = base
            for byte in below:
                self.check[base + byte + 1] = node
                waiting.append((base + byte + 1, prefix + bytes([byte])))

    def _reserve(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base += [0] * more
            self.check += [-1] * more
            self.value += [-1] * more

    def prefixes(self, text: bytes, start: int) -> Iterator[tuple[int, int]]:
        """All entries that begin at ``start``, as (end, number)."""
        base, check, value, node = self.base, self.check, self.value, 0
        for end in range(start, len(text)):
            child = base[node] + text[end] + 1
            if check[child] != node:
                return
            node = child
            if value[node] >= 0:
                yield end + 1, value[node]


@dataclass(frozen=True)
class Vocabulary:
    """``pieces`` with their log scores, by id, and the ids of the 256 single bytes; ``name`` tells vocabularies apart."""

    name: str
    pieces: dict[int, str]
    scores: dict[int, float]
    byte_ids: tuple[int, ...]


def read_vocabulary(model_file: str) -> Vocabulary:
    """The vocabulary of a SentencePiece model that has byte pieces.

    Where the file ranks its pieces by merge order (whole numbers down to
    minus the vocabulary's size) in place of log probabilities, these follow
    from the ranks by Zipf's law.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    by_byte = {model.id_to_piece(i): i for i in ids if model.is_byte(i)}
    plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    scores = {i: model.get_score(i) for i in plain}
    if all(s == int(s) for s in scores.values()):
        total = math.log(sum(1 / (2 - s) for s in scores.values()))
        scores = {i: -math.log(2 - s) - total for i, s in scores.items()}
    with open(model_file, "rb") as file:
        name = hashlib.sha256(file.read()).hexdigest()
    return Vocabulary(name, {i: model.id_to_piece(i) for i in plain}, scores, tuple(by_byte[f"<0x{b:02X}>"] for b in range(256)))


class UnigramTokenizer:
    """Encodes and decodes with a ``Vocabulary``.

    A text gets one marker in front, and every space becomes a marker.  A piece
    never has a marker after another character, so the best spelling of a text
    is that of its words, each with the markers before it.
    """

    def __init__(self, vocabulary: Vocabulary):
        usable = {i: p for i, p in vocabulary.pieces.items() if MARKER not in p.lstrip(MARKER)}
        self.names = vocabulary.pieces
        self.scores, self.byte_ids = vocabulary.scores, vocabulary.byte_ids
        self.spelling = {i: p.replace(MARKER, " ").encode() for i, p in vocabulary.pieces.items()}
        self.spelling |= {i: bytes([b]) for b, i in enumerate(vocabulary.byte_ids)}
        self.unknown = min(vocabulary.scores.values(), default=0.0) - 10.0
        self.trie = DoubleArrayTrie({p.encode(): i for i, p in sorted(usable.items(), reverse=True)})
        alone = not any("\n" in p for p in usable.values())  # a line break is then always spelt by itself
        self.units = re.compile(r"\n| *[^ \n]+| +" if alone else " *[^ ]+| +")
        self.arrays = tuple(np.array(x, np.int64) for x in (self.trie.base, self.trie.check, self.trie.value))
        self.score_table = np.full(max(self.scores, default=0) + 2, -np.inf)
        self.score_table[list(self.scores)] = list(self.scores.values())
        self.known: dict[str, bytes] = {}

    def _spell(self, word: str) -> bytes:
        """Viterbi search over one word; its ids as 32-bit numbers."""
        # A marker that the text itself holds must not decode to a space: it's spelt in bytes.
        text = word.replace(MARKER, "\0").replace(" ", MARKER).encode()
        literal = {i for i, byte in enumerate(text) if byte == 0} if MARKER in word else ()
        count, scores, unreached = len(text), self.scores, -math.inf
        best, begins, pieces = [unreached] * (count + 1), [0] * (count + 1), [-1] * (count + 1)
        best[0] = 0.0
        for at in range(count):
            if (here := best[at]) == unreached:
                continue
            lead = text[at]
            width = 1 if lead < 0x80 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4
            if here + self.unknown > best[at + width]:
                best[at + width], begins[at + width], pieces[at + width] = here + self.unknown, at, -1
            for end, piece in self.trie.prefixes(text, at):
                if (score := here + scores[piece]) > best[end]:
                    best[end], begins[end], pieces[end] = score, at, piece
        ids: list[int] = []
        nulls = [i for i, c in enumerate(word) if c in (MARKER, "\0")] if literal else []
        while count:
            at, piece = begins[count], pieces[count]
            if piece >= 0:
                ids.append(piece)
            elif at in literal:
                which = text[:at].count(0)
                ids += [self.byte_ids[b] for b in reversed(word[nulls[which]].encode())]
            else:
                ids += [self.byte_ids[b] for b in reversed(text[at:count])]
            count = at
        return np.array(ids[::-1], np.int32).tobytes()

    def _spell_all(self, words: list[str]) -> None:
        """The same search over many words at once, for those that pieces cover; ``_spell`` does the rest."""
        data = [word.replace(" ", MARKER).encode() for word in words]
        lengths = np.fromiter(map(len, data), np.int64, len(data))
        width = int(lengths.max(initial=0))
        text = np.frombuffer(b"".join(d.ljust(width, b"\xff") for d in data), np.uint8).reshape(len(data), width)
        base, check, value = self.arrays
        best = np.full((len(data), width + 1), -np.inf)
        best[:, 0] = 0.0
        begins, pieces = np.zeros(best.shape, np.int16), np.full(best.shape, -1, np.int32)
        for at in range(width):
            rows = np.nonzero(best[:, at] > -np.inf)[0]
            here, node = best[rows, at], np.zeros(len(rows), np.int64)
            for end in range(at, width):
                child = base[node] + text[rows, end] + 1
                fits = check[child] == node
                rows, here, node = rows[fits], here[fits], child[fits]
                if not len(rows):
                    break
                found = value[node]
                score = np.where(found >= 0, here + self.score_table[found], -np.inf)
                better = score > best[rows, end + 1]
                won = rows[better]
                best[won, end + 1], begins[won, end + 1], pieces[won, end + 1] = score[better], at, found[better]
        reached = best[np.arange(len(data)), lengths] > -np.inf
        ends, steps, every = np.where(reached, lengths, 0), [], np.arange(len(data))
        while ends.any():
            steps.append(np.where(ends > 0, pieces[every, ends], -1))
            ends = np.where(ends > 0, begins[every, ends], 0)
        spelt = np.array(steps[::-1], np.int32).reshape(len(steps), len(data)).T  # a short word's row begins with -1s
        lasts, packed = 4 * len(steps) * (every + 1), np.ascontiguousarray(spelt).tobytes()
        firsts = lasts - 4 * (spelt >= 0).sum(axis=1)
        for word, first, last, whole in zip(words, firsts.tolist(), lasts.tolist(), reached.tolist()):
            self.known[word] = packed[first:last] if whole else self._spell(word)

    def encode_all(self, texts: Sequence[str | None]) -> Iterator[np.ndarray]:
        """Ids of each text; none for a null or empty one."""
        group, size = [], 0
        for text in texts:
            group.append(self.units.findall(" " + text) if text else [])
            size += len(text or "")
            if size > GROUP_CHARS:
                yield from self._encode_group(group)
                group, size = [], 0
        yield from self._encode_group(group)

    def _encode_group(self, group: list[list[str]]) -> Iterator[np.ndarray]:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = sorted(set().union(*group).difference(self.known), key=len)
        for begin in range(0, len(new), 4096):
            part = new[begin : begin + 4096]
            plain = [w for w in part if len(w) <= LONGEST and MARKER not in w]
            self._spell_all(plain)
            for word in part if len(plain) < len(part) else ():
                if word not in self.known:
                    self.known[word] = self._spell(word)
        for units in group:
            yield np.frombuffer(b"".join(map(self.known.__getitem__, units)), np.int32)

    def encode(self, text: str | None) -> list[int]:
        """Ids of one text."""
        return next(self.encode_all([text])).tolist()

    def decode(self, ids: Sequence[int]) -> str:
        """The text that ``ids`` spell, without the marker in front."""
        return b"".join(map(self.spelling.__getitem__, ids)).decode(errors="replace")[1:]


def encode_documents(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``documents`` with ``ids``, the pieces of ``text``, and ``restored``: whether they decode to the same text.

    A null or empty text has no ids.
    """

    def compute(texts: Sequence[str | None]):
        tokenizer = _tokenizer(vocabulary)
        ids = list(tokenizer.encode_all(texts))
        return ids, [tokenizer.decode(i.tolist()) == (text or "") for i, text in zip(ids, texts)]

    return append_columns(documents, ["text"], "ids array<int>, restored boolean", compute)


_BUILT: dict[str, UnigramTokenizer] = {}


def _tokenizer(vocabulary: Vocabulary) -> UnigramTokenizer:
    """The tokenizer of this process: later tasks find its trie built and common words spelt."""
    if vocabulary.name not in _BUILT:
        _BUILT.clear()
        _BUILT[vocabulary.name] = UnigramTokenizer(vocabulary)
    return _BUILT[vocabulary.name]
