"""Tokenise a corpus and store the ids as ORC files, in document order.

The files are cut into stripes that tasks read in parallel. ORC stores integers with run-length and
bit-packed encoding, and its row indexes and Bloom filters on the document id let a reader skip
stripes and row groups that cannot hold a wanted document. Files and rows are in ascending order of
the document id, and every row knows how many ids precede it in its part, so the whole corpus can be
addressed as one sequence of ids.
"""

from __future__ import annotations

import codecs
import json
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoenrich.llm.bpe import LETTERS
from geoenrich.llm.words import slices, text_bytes

END_ID = 2
STRIPE_BYTES = 64 * 1024 * 1024
ROW_INDEX_STRIDE = 1_000
CACHED_PIECES = 600_000   # a worker remembers up to twice as many

# Byte-level tokenizers split a text before they merge bytes, and always split before a space that no
# white space follows. Texts are cut there, so that each distinct word is encoded once and looked up
# afterwards. A new word is cut further, at places where such tokenizers always split as well: between an
# ASCII letter or digit and a full stop, comma or line end, and after a line end that stands alone.
_CUT_WORD = re.compile(r"(?<=[A-Za-z0-9])(?=[.,\n])|(?<=\S\n)(?=\S)")
_MAYBE_SPACE = np.zeros(256, dtype=bool)  # bytes that white space can begin with, beyond ASCII as well
_MAYBE_SPACE[[*range(0x09, 0x0E), *range(0x1C, 0x21), 0xC2, 0xE1, 0xE2, 0xE3]] = True

# Most new words are a run of letters, perhaps with punctuation behind it and the next line's first word. Such
# tokenizers never split a run of letters, so these need no search for places to split. An apostrophe can belong
# to the letters after it.
_LATIN = "A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u024F"
_LETTERS = re.compile(f" ?[{_LATIN}]+")
_LETTERS_AND_REST = re.compile(rf"( ?[{_LATIN}]+)([!-&(-/:-@\[-`{{-~]+\n?)([{_LATIN}]*)")
_BYTE_LETTERS = "".join(chr(LETTERS[b]) for b in range(256))
LETTERS_AT_ONCE = 200     # runs of letters that the tokenizer is given as one text
LETTERS_BATCH = 20_000    # and in one call


def cut_words(texts: list[str]) -> tuple[pa.StringArray, np.ndarray]:
    """Cut texts before every space that no white space follows; the words of all texts, and offsets per text."""
    data, bounds = text_bytes(pa.array(texts, pa.string()))
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[:-2] = (data[:-1] == 0x20) & ~_MAYBE_SPACE[data[1:]]
    cut[bounds[1:] - 1] = False  # a text's last byte, which the next text follows
    cut[bounds] = True
    starts = np.flatnonzero(cut)
    words = pa.StringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts.astype(np.int32)), pa.py_buffer(data))
    return words, np.searchsorted(starts, bounds)


class PieceEncoder:
    """Encodes texts with a byte-level BPE tokenizer, remembering the ids of recent pieces."""

    def __init__(self, definition: str, end_id: int):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import Split

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        self.tokenizer = Tokenizer.from_str(definition)
        spec = json.loads(definition)
        splits = spec["pre_tokenizer"] or {}
        self.line_end = spec["model"]["vocab"].get(_BYTE_LETTERS[ord("\n")]) if (
            spec["normalizer"] is None and splits.get("type") == "ByteLevel" and splits.get("use_regex", True)
            and not splits["add_prefix_space"]) else None
        self.letters = Tokenizer.from_str(definition)  # the same, for runs of letters in lines of their own
        self.letters.pre_tokenizer = Split(_BYTE_LETTERS[ord("\n")], "isolated")
        self.special = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.find_special = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.end = np.array([end_id], dtype="<u4").tobytes()
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}  # known pieces that may not have been used for a while

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text and the end id, as little-endian 32-bit integers.

        The string of a special token has that token's id, and the text around it is encoded on its own.
        """
        mixed = {i: self.find_special.split(t) for i, t in enumerate(texts) if any(s in t for s in self.special)}
        if not mixed:
            return [ids + self.end for ids in self._encode(texts)]
        parts = [mixed.get(i, [t]) for i, t in enumerate(texts)]
        coded = iter(self._encode([p for cut in parts for p in cut[::2]]))
        return [b"".join(self.special[p].to_bytes(4, "little") if i % 2 else next(coded) for i, p in enumerate(cut)) + self.end
                for cut in parts]

    def _encode(self, texts: list[str]) -> list[bytes]:
        """The ids of texts without special tokens."""
        words, at = cut_words(texts)
        words = words.dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > CACHED_PIECES:
            self.known, self.older = {}, self.known
        missing = [w for w in distinct if w not in self.known]
        if self.older:
            self.known.update((w, self.older[w]) for w in missing if w in self.older)
            missing = [w for w in missing if w not in self.known]
        plain, cut = set(), {}
        for w in missing:
            if self.line_end is not None and _LETTERS.fullmatch(w):
                plain.add(w)
            elif self.line_end is not None and (m := _LETTERS_AND_REST.fullmatch(w)):
                cut[w] = m.groups()
            else:
                cut[w] = _CUT_WORD.split(w)
        new = set().union(*cut.values()).difference(self.known, plain, [""])
        if self.line_end is not None:
            plain.update(filter(_LETTERS.fullmatch, new))
        self._learn_letters(list(plain))
        self._learn(list(new - plain))
        self.known[""] = b""
        self.known.update({w: b"".join(map(self.known.__getitem__, p)) for w, p in cut.items()})
        coded = pa.array([self.known[w] for w in distinct], pa.binary()).take(words.indices)
        ids, ends = text_bytes(coded)
        raw, ends = ids.tobytes(), ends[at].tolist()
        return [raw[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]

    def _learn_letters(self, runs: list[str]) -> None:
        """Learn runs of letters. They are encoded as lines, and the ids of line ends tell them apart."""
        for i in range(0, len(runs), LETTERS_BATCH):
            batch = runs[i:i + LETTERS_BATCH]
            lines = ["\n".join([*batch[k:k + LETTERS_AT_ONCE], ""]) for k in range(0, len(batch), LETTERS_AT_ONCE)]
            coded = self.letters.encode_batch_fast(
                [codecs.charmap_decode(t.encode(), "strict", _BYTE_LETTERS)[0] for t in lines], add_special_tokens=False)
            ids = np.concatenate([np.array(c.ids, dtype="<u4") for c in coded])
            raw, ends = ids.tobytes(), np.flatnonzero(ids == self.line_end) * 4
            starts = np.append(0, ends[:-1] + 4)
            self.known.update((p, raw[a:b]) for p, a, b in zip(batch, starts.tolist(), ends.tolist(), strict=True))

    def _learn(self, pieces: list[str]) -> None:
        if pieces:
            coded = self.tokenizer.encode(pieces, is_pretokenized=True, add_special_tokens=False)
            raw = np.array(coded.ids, dtype="<u4").tobytes()
            cut = (4 * np.searchsorted(np.array(coded.word_ids, dtype=np.int64), np.arange(len(pieces) + 1))).tolist()
            self.known.update((p, raw[a:b]) for p, a, b in zip(pieces, cut[:-1], cut[1:], strict=True))


@lru_cache(maxsize=1)
def shared_encoder(definition: str, end_id: int) -> PieceEncoder:
    """The encoder of this worker process, whose known pieces serve all of its tasks."""
    return PieceEncoder(definition, end_id)


def encode_texts(docs: DataFrame, tokenizer_file: str, end_id: int = END_ID, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Token ids of every document in ascending id order: ``doc_id``, ``part``, ``start_in_part``, ``n_tokens``, ``ids``.

    Each document ends with ``end_id``; a null or empty text is only that. Null ids come first, and
    rows of equal ids stand together in text order. The tokenizer's definition is read once and sent
    to the tasks.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, start = shared_encoder(definition.value, end_id), TaskContext.get().partitionId(), 0
        for batch in batches:
            row = 0
            for texts in slices(batch.column(1)):
                coded = encoder.encode([t or "" for t in texts.to_pylist()])
                sizes = np.array([len(c) // 4 for c in coded], dtype=np.int64)
                ends = np.cumsum(sizes)
                ids = pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], ends]).astype(np.int32)),
                    pa.array(np.frombuffer(b"".join(coded), dtype=np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(texts)), pa.array(np.full(len(texts), part, dtype=np.int32)),
                     pa.array(start + ends - sizes), pa.array(sizes), ids],
                    names=["doc_id", "part", "start_in_part", "n_tokens", "ids"])
                row += len(texts)
                start += int(ends[-1])

    ordered = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")) \
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return ordered.mapInArrow(encode, "doc_id long, part int, start_in_part long, n_tokens long, ids array<int>")


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID, id_col: str = "doc_id",
                      text_col: str = "text") -> None:
    """Encode ``docs`` and write them as ORC to ``path``, which must not exist yet."""
    encoded = encode_texts(docs, tokenizer_file, end_id, id_col, text_col)
    encoded.write.options(**{
        "compression": "zstd", "orc.stripe.size": STRIPE_BYTES, "orc.row.index.stride": ROW_INDEX_STRIDE,
        "orc.bloom.filter.columns": "doc_id", "orc.bloom.filter.fpp": 0.01}).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read token files with ``start``, the number of ids before each document in the whole corpus.

    Filters on ``doc_id`` are pushed down to the stripes' statistics and Bloom filters.
    """
    rows = spark.read.schema("doc_id long, part int, start_in_part long, n_tokens long, ids array<int>").orc(path)
    parts = rows.groupBy("part").agg(F.max(F.col("start_in_part") + F.col("n_tokens")).alias("size"))
    before = F.sum("size").over(Window.orderBy("part")) - F.col("size")  # one row per write task, so small
    return rows.join(F.broadcast(parts.select("part", before.alias("before"))), "part").select(
        "doc_id", (F.col("before") + F.col("start_in_part")).alias("start"), "n_tokens", "ids")


def ids_crc32(ids: Column) -> Column:
    """Unsigned CRC-32 of an array of ids, written as little-endian 32-bit integers."""
    @F.arrow_udf("long")
    def crc(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            at = lists.offsets.to_numpy()
            raw = np.ascontiguousarray(lists.values.to_numpy(zero_copy_only=False), dtype="<i4")
            yield pa.array([zlib.crc32(raw[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)], pa.int64())

    return crc(ids)
