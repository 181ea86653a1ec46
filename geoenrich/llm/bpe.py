"""Encode texts with a byte-pair tokenizer in bounded memory, and decode ids back to text.

A tokenizer of this kind splits a text into words and merges neighbouring symbols of each word, always the pair
that stands first in its merge list. What follows in a word can change how its beginning is merged, but only
through a chain of merges of ever later rank, each reaching one symbol further to the left. The longest such chain
in the merge list is a sufficient lookahead: a token that ends further than that before the last symbol read is
final. Words are therefore read through a window of bounded size, and tokens leave it once they are final. All new
words of a batch run through their windows side by side, as array operations.

Decoding feeds the bytes of each token to an incremental UTF-8 decoder, so that characters cut between tokens
are put together again and no more than an unfinished character is held back.

This works for tokenizers that drop white space between words, have the byte alphabet and a merge list in which
every part was merged before it is used, as training yields it.
"""

from __future__ import annotations

import codecs
import json
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from geoenrich.llm.words import slices

WINDOW = 1024              # symbols read at a time beyond the lookahead
KNOWN_WORDS = 400_000      # words whose ids a worker remembers, twice over
DECODED_IDS = 100_000      # ids decoded at a time
NEVER = np.iinfo(np.int64).max
LATIN = regex.compile(r"[!-~\u00A1-\u024F]+")   # characters that every Unicode version classes alike
# The byte alphabet: printable Latin-1 characters stand for their own byte, 256 and up for the other bytes.
PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
LETTERS = dict(zip([*PRINTABLE, *(b for b in range(256) if b not in PRINTABLE)], [*PRINTABLE, *range(256, 512)]))


def sufficient_lookahead(merges: Iterable[tuple[str, str]], length=len) -> int:
    """Symbols after a token's end that must be known before the token is final.

    A later symbol moves the point up to which two readings of a word agree by the left part of a merge. The next
    merge that moves it has a later rank, and its right part begins with what was merged before.
    """
    begins: dict[str, str] = {}   # the left part that each merged symbol begins with
    reach: dict[str, int] = {}    # the longest chain that ends with a merge of this left part
    for left, right in merges:
        for part in (left, right):
            if length(part) > 1 and part not in begins:
                raise ValueError(f"the merge list uses {part!r} before it is merged")
        before, start = 0, right
        while start is not None:
            before, start = max(before, reach.get(start, 0)), begins.get(start)
        reach[left] = max(reach.get(left, 0), before + length(left))
        begins[left + right] = left
    return max(reach.values(), default=0)


class Encoder:
    """Encodes texts as the tokenizer defined by a JSON text does, without adding special tokens."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        rules = Tokenizer.from_str(definition)
        self.normalize = rules.normalizer.normalize_str if rules.normalizer else str
        self.split = rules.pre_tokenizer.pre_tokenize_str
        spec = json.loads(definition)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        by_length = sorted(self.special, key=len, reverse=True)
        self.find_special = regex.compile("(" + "|".join(map(regex.escape, by_length)) + ")" if by_length else "(?!)()")
        words, bytes_ = spec["pre_tokenizer"]["pretokenizers"]
        if (words["type"], words["behavior"], words["invert"], bytes_["type"]) != ("Split", "Removed", True, "ByteLevel"):
            raise ValueError("the tokenizer must pick words by a pattern and read their bytes")
        self.pieces = regex.compile(words["pattern"]["Regex"] + "| ")
        self.letter_of_byte = np.array([LETTERS[b] for b in range(256)])
        vocab, end = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"] or ""
        merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in spec["model"]["merges"]]

        def length(token: str) -> int:
            return len(token.removesuffix(end)) or len(token)

        self.lookahead = sufficient_lookahead(merges, length)
        self.length = np.zeros(max(vocab.values()) + 1, dtype=np.int64)
        self.length[list(vocab.values())] = [length(t) for t in vocab]
        letters = [t for t in vocab if len(t) == 1]
        self.inner, self.last = np.zeros((2, max(map(ord, letters)) + 1), dtype=np.int64)
        self.inner[[ord(t) for t in letters]] = [vocab[t] for t in letters]
        self.last[[ord(t) for t in letters]] = [vocab[t + end] for t in letters]
        pairs = np.array([vocab[a] << 32 | vocab[b] for a, b in merges])
        self.rank = np.argsort(pairs)
        self.pairs = pairs[self.rank]
        self.merged = np.array([vocab[a + b] for a, b in merges])
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}   # known words that may not have been used for a while

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        words = [t.replace("\n", " ").split(" ") for t in texts]  # white space of any kind only parts words
        if len(self.known) > KNOWN_WORDS:
            self.known, self.older = {}, self.known
        self._learn([w for w in set().union(*words) if w not in self.known])
        return [b"".join(map(self.known.__getitem__, w)) for w in words]

    def _learn(self, words: list[str]) -> None:
        """Work out the ids of words. They may hold special tokens and white space other than blanks."""
        if self.older:
            self.known.update((w, self.older[w]) for w in words if w in self.older)
            words = [w for w in words if w not in self.known]
        any_special = self.find_special.search(" ".join(words)) is not None
        plain = [w for w in words if LATIN.fullmatch(w) and not (any_special and self.find_special.search(w))]
        if plain:
            self._remember(plain, *self._cut_latin(self.normalize(" ".join(plain))))
        if len(plain) == len(words):
            return
        others = [w for w in words if w not in self.known]
        mixed = {w: cut for w in others if len(cut := self.find_special.split(w)) > 1}
        parts = {p for cut in mixed.values() for p in cut[::2]}.union(w for w in others if w not in mixed)
        rest = [p for p in parts if p not in self.known]
        self._remember(rest, *self._cut_any([self.normalize(w) for w in rest]))
        for word, cut in mixed.items():
            self.known[word] = b"".join(self.special[p].to_bytes(4, "little") if i % 2 else self.known[p] for i, p in enumerate(cut))

    def _cut_latin(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Cut blank-separated words of Latin letters into pieces: all their symbols, each piece's size, each piece's word."""
        letters = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
        ends = np.cumsum(np.fromiter(map(len, self.pieces.findall(text)), dtype=np.int64))
        starts = np.concatenate([[0], ends[:-1]])
        blank = letters[starts] == ord(" ")
        byte_ends = np.cumsum(1 + (letters > 0x7F) + (letters > 0x7FF))
        sizes = np.diff(byte_ends[ends - 1], prepend=0)
        raw = np.frombuffer(text.encode(), dtype=np.uint8)
        return self.letter_of_byte[raw[raw != ord(" ")]], sizes[~blank], np.cumsum(blank)[~blank]

    def _cut_any(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The same for words of any characters, cut by the tokenizer's own rules."""
        found = self.split("\n".join(words))
        starts = np.cumsum([0] + [len(w) + 1 for w in words])
        letters = np.frombuffer("".join(piece for piece, _ in found).encode("utf-32-le"), dtype=np.uint32)
        return (letters, np.array([len(piece) for piece, _ in found], dtype=np.int64),
                np.searchsorted(starts, np.array([at for _, (at, _) in found], dtype=np.int64), side="right") - 1)

    def _remember(self, words: list[str], letters: np.ndarray, sizes: np.ndarray, word: np.ndarray) -> None:
        """Store the ids of words, given their pieces."""
        ids, counts = self._tokens(letters, sizes)
        ends = 4 * np.cumsum(np.bincount(word, weights=counts, minlength=len(words)).astype(np.int64))
        raw = ids.astype("<u4").tobytes()
        self.known.update((w, raw[a:b]) for w, a, b in zip(words, [0, *ends[:-1].tolist()], ends.tolist()))

    def _tokens(self, letters: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces in a row, and how many each has."""
        symbols, ends = self.inner[letters], np.cumsum(sizes)
        symbols[ends - 1] = self.last[letters[ends - 1]]
        at, waiting, out = ends - sizes, np.arange(len(sizes)), []
        while len(waiting):
            width = np.minimum(ends[waiting] - at[waiting], WINDOW + self.lookahead)
            row = np.repeat(np.arange(len(waiting)), width)
            before = np.cumsum(width) - width
            ids, row = self._merge(symbols[np.arange(len(row)) + (at[waiting] - before)[row]], row)
            covered = np.cumsum(self.length[ids]) - before[row]
            whole = at[waiting] + width == ends[waiting]
            final = whole[row] | (covered <= (width - self.lookahead)[row])
            out.append((waiting[row[final]], ids[final]))
            at[waiting] += np.bincount(row[final], weights=self.length[ids[final]], minlength=len(waiting)).astype(np.int64)
            waiting = waiting[~whole]
        piece, ids = (np.concatenate(c) for c in zip(*out)) if out else (np.zeros(0, np.int64),) * 2
        return ids[np.argsort(piece, kind="stable")] if len(out) > 1 else ids, np.bincount(piece, minlength=len(sizes))

    def _merge(self, ids: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols of every row until none of its pairs is in the merge list."""
        done = []
        while len(ids):
            pair = ids[:-1] << 32 | ids[1:]
            place = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
            rank = np.full(len(ids), NEVER)
            rank[:-1] = np.where((self.pairs[place] == pair) & (row[:-1] == row[1:]), self.rank[place], NEVER)
            first = np.flatnonzero(np.diff(row, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(rank, first), np.diff(first, append=len(ids)))
            over = lowest == NEVER
            if over.any():
                done.append((ids[over], row[over]))
            take = (rank == lowest) & ~over
            # Of overlapping pairs, as in aaa, every other one is merged, from the left.
            begin = take & ~np.concatenate([[False], take[:-1]])
            spot = np.arange(len(ids))
            take &= (spot - np.maximum.accumulate(np.where(begin, spot, 0))) % 2 == 0
            ids[take] = self.merged[rank[take]]
            keep = ~over & ~np.concatenate([[False], take[:-1]])
            ids, row = ids[keep], row[keep]
        ids, row = (np.concatenate(c) for c in zip(*done)) if done else (ids, row)
        order = np.argsort(row, kind="stable")
        return ids[order], row[order]


class Decoder:
    """Turns ids into text piece by piece.

    As the tokenizer's own decoding does, tokens are written as the vocabulary spells them, with a blank between
    them. With ``readable``, bytes become the characters they stand for, and word ends become blanks.
    """

    def __init__(self, definition: str, readable: bool = False):
        spec = json.loads(definition)
        vocab, end = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        special = {t["id"]: t["content"].encode() for t in spec["added_tokens"]}
        self.between = b"" if readable else b" "
        self.token = [b""] * (max([*vocab.values(), *special]) + 1)
        byte_of = {chr(letter): byte for byte, letter in LETTERS.items()}
        for token, i in vocab.items():
            if readable:
                closed = bool(end) and token.endswith(end)
                self.token[i] = bytes(byte_of[c] for c in (token.removesuffix(end) if closed else token)) + b" " * closed
            else:
                self.token[i] = token.encode()
        for i, text in special.items():
            self.token[i] = text
        self.start()

    def start(self) -> None:
        """Begin a new text."""
        self.text, self.begun = codecs.getincrementaldecoder("utf-8")("replace"), False

    def feed(self, ids: list[int]) -> str:
        """The text that is certain once these ids are read, after all earlier ones."""
        raw = self.between.join(map(self.token.__getitem__, ids))
        raw = self.between + raw if self.begun and ids else raw
        self.begun = self.begun or bool(ids)
        return self.text.decode(raw)

    def finish(self) -> str:
        """The end of the text: a character that was never finished, if any."""
        return self.text.decode(b"", final=True)

    def decode(self, ids: bytes) -> str:
        """The whole text of ids given as little-endian 32-bit integers."""
        self.start()
        steps = range(0, len(ids), 4 * DECODED_IDS)
        return "".join([*(self.feed(np.frombuffer(ids[i:i + 4 * DECODED_IDS], dtype="<u4").tolist()) for i in steps), self.finish()])


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> Encoder:
    """The encoder of this worker process, whose known words serve all of its tasks."""
    return Encoder(definition)


@lru_cache(maxsize=2)
def shared_decoder(definition: str, readable: bool) -> Decoder:
    """The decoder of this worker process."""
    return Decoder(definition, readable)


def _shared_definition(tokenizer_file: str):
    with open(tokenizer_file, encoding="utf-8") as f:
        return SparkSession.active().sparkContext.broadcast(f.read())


def _encoded(encoder: Encoder, batch: pa.Array) -> Iterator[list[bytes]]:
    for texts in slices(batch):
        yield encoder.encode([t or "" for t in texts.to_pylist()])


def encode_text(text: Column, tokenizer_file: str) -> Column:
    """The token ids of a text as little-endian 32-bit integers in a row; a null text has none, like an empty one."""
    definition = _shared_definition(tokenizer_file)

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = shared_encoder(definition.value)
        for batch in batches:
            yield pa.array([ids for part in _encoded(encoder, batch) for ids in part], pa.binary())

    return encode(text)


def decode_ids(ids: Column, tokenizer_file: str, readable: bool = False) -> Column:
    """The text of ids as :func:`encode_text` packs them; null for null. See :class:`Decoder` for ``readable``."""
    definition = _shared_definition(tokenizer_file)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = shared_decoder(definition.value, readable)
        for batch in batches:
            yield pa.array([None if x is None else decoder.decode(x) for x in batch.to_pylist()], pa.string())

    return decode(ids)


def round_trip(text: Column, tokenizer_file: str) -> Column:
    """The ``ids`` of a text and the ``text`` they decode to, worked out in one go."""
    definition = _shared_definition(tokenizer_file)

    @F.arrow_udf("ids binary, text string")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, decoder = shared_encoder(definition.value), shared_decoder(definition.value, False)
        for batch in batches:
            parts = [pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(map(decoder.decode, ids), pa.string())],
                                                names=["ids", "text"]) for ids in _encoded(encoder, batch)]
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.struct([("ids", pa.binary()), ("text", pa.string())]))

    return both(text)
