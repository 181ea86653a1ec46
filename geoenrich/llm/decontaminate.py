"""Find benchmark passages in a corpus with a prefix-filtered set join.

A benchmark item counts as present where a window of its consecutive words (13 by default; a
shorter item is one window) occurs word for word in a document. To be contained, every word of a
window must occur in the document, so one necessary prefix word per window is enough to find
candidates. Words are ordered by rarity over the whole corpus and each window is filed under its
rarest word. Only where a document holds that word is the window tried: it must fit between the
document's ends (length and positional bounds) and then match exactly at that place.

The benchmark is the query set: it is read in blocks of bounded size, and one block's index is
broadcast at a time. Documents are not shuffled unless the benchmark has several blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoenrich.llm.frames import free_names, stored
from geoenrich.llm.words import ALPHANUMERIC, hash_words, slices

WINDOW = 13
MIN_SHARE = 0.05
BLOCK_ITEMS = 20_000
BLOCK_CHARS = 20_000_000
MARKS = "n_words long, spans array<struct<start:long,stop:long>>, item_ids array<string>"


class WindowIndex:
    """Windows of a block of items, filed under their rarest word."""

    def __init__(self, item_ids: list[str | None], texts: list[str | None], size: int):
        words, at = hash_words(pa.array(texts, pa.string()), ALPHANUMERIC)
        self.item_ids, self.words = item_ids, words
        begins, lengths, owners = [], [], []
        for i in range(len(texts)):
            n = int(at[i + 1] - at[i])
            for k in range(max(n - size + 1, min(n, 1))):
                begins.append(int(at[i]) + k)
                lengths.append(min(n, size))
                owners.append(i)
        self.begins, self.lengths, self.owners = (np.array(x, dtype=np.int64) for x in (begins, lengths, owners))
        self.vocabulary = np.unique(words)

    def order_by_rarity(self, counts: dict[int, int]) -> None:
        """File every window under its word of the lowest corpus count (ties: the smallest hash)."""
        rank = np.array([counts.get(int(w), 0) for w in self.vocabulary.view(np.int64)], dtype=np.int64)
        of_word = rank[np.searchsorted(self.vocabulary, self.words)] if len(self.words) else rank
        self.offsets = np.array(
            [np.lexsort((self.words[b:b + n], of_word[b:b + n]))[0]
             for b, n in zip(self.begins, self.lengths, strict=True)], dtype=np.int64)
        keys = self.words[self.begins + self.offsets] if len(self.begins) else self.words
        order = np.argsort(keys, kind="stable")
        self.begins, self.lengths, self.owners, self.offsets = (
            x[order] for x in (self.begins, self.lengths, self.owners, self.offsets))
        self.keys, self.first = np.unique(keys[order], return_index=True)
        self.last = np.append(self.first[1:], len(order)).astype(np.int64)

    def find(self, words: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All occurrences of windows in a batch of texts: window numbers and word positions."""
        if not len(self.keys) or not len(words):
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        slot = np.minimum(np.searchsorted(self.keys, words), len(self.keys) - 1)
        hits = np.flatnonzero(self.keys[slot] == words)
        text = np.searchsorted(at, hits, side="right") - 1
        found, places = [], []
        low, high = self.first[slot[hits]], self.last[slot[hits]]
        while len(hits):  # try the next window of each key, for all hits at once
            start = hits - self.offsets[low]
            fits = (start >= at[text]) & (start + self.lengths[low] <= at[text + 1])
            window, start = low[fits], start[fits]
            for k in range(int(self.lengths.max())):
                same = (k >= self.lengths[window]) | (
                    words[np.minimum(start + k, len(words) - 1)]
                    == self.words[np.minimum(self.begins[window] + k, len(self.words) - 1)])
                window, start = window[same], start[same]
            found.append(window)
            places.append(start)
            low = low + 1
            more = low < high
            hits, text, low, high = hits[more], text[more], low[more], high[more]
        return (np.concatenate(found), np.concatenate(places)) if found else (low, low)

    def marks(self, texts: pa.Array) -> list[dict]:
        """Per text: its number of words, the merged spans of hit words, and the items found."""
        words, at = hash_words(texts, ALPHANUMERIC)
        window, start = self.find(words, at)
        cover = np.zeros(len(words) + 1, dtype=np.int64)
        np.add.at(cover, start, 1)
        np.add.at(cover, start + self.lengths[window], -1)
        inside = np.cumsum(cover)[:-1] > 0
        text = np.searchsorted(at, start, side="right") - 1
        order = np.argsort(text, kind="stable")
        window, text = window[order], text[order]
        cut = np.searchsorted(text, np.arange(len(at)))
        out = []
        for i in range(len(at) - 1):
            spans, items = [], []
            if cut[i] < cut[i + 1]:
                edges = np.flatnonzero(np.diff(np.concatenate([[0], inside[at[i]:at[i + 1]], [0]]).astype(np.int8)))
                spans = [{"start": int(a), "stop": int(b)} for a, b in edges.reshape(-1, 2)]
                items = sorted({self.item_ids[o] for o in self.owners[window[cut[i]:cut[i + 1]]]} - {None})
            out.append({"n_words": int(at[i + 1] - at[i]), "spans": spans, "item_ids": items})
        return out


def _blocks(benchmark: DataFrame, id_col: str, text_col: str, size: int) -> Iterator[tuple[list, list]]:
    """The benchmark in blocks of at most ``size`` items and about ``BLOCK_CHARS`` characters."""
    ids, texts, chars = [], [], 0
    for row in benchmark.select(F.col(id_col).cast("string"), F.col(text_col)).toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        chars += len(row[1] or "")
        if len(ids) == size or chars >= BLOCK_CHARS:
            yield ids, texts
            ids, texts, chars = [], [], 0
    if ids:
        yield ids, texts


def count_words(docs: DataFrame, text_col: str, vocabulary: np.ndarray) -> dict[int, int]:
    """How often each word of a bounded vocabulary (sorted hashes) occurs in the whole corpus."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        total = np.zeros(len(known), dtype=np.int64)
        for batch in batches:
            for texts in slices(batch.column(0)):
                words, _ = hash_words(texts, ALPHANUMERIC)
                slot = np.minimum(np.searchsorted(known, words), len(known) - 1)
                total += np.bincount(slot[known[slot] == words], minlength=len(known))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array(known.view(np.int64)[seen]), pa.array(total[seen])], names=["word", "n"])

    if not len(vocabulary):
        return {}
    counts = docs.select(F.col(text_col).cast("binary")).mapInArrow(count, "word long, n long")
    return {r.word: r.n for r in counts.groupBy("word").agg(F.sum("n").alias("n")).toLocalIterator()}


def with_benchmark_marks(docs: DataFrame, benchmark: DataFrame, into: str, text_col: str = "text",
                         item_id_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW,
                         block_items: int = BLOCK_ITEMS) -> DataFrame:
    """``docs`` with a struct column ``into``: ``n_words``, the ``spans`` of words hit, and the ``item_ids`` found.

    Words are runs of ASCII letters, digits and characters above ASCII, with A to Z as a to z.
    Spans are merged, disjoint and in order. A null or empty text has no words and no spans. Items
    without words match nothing; an item with a null id marks words but is not listed; repeated
    items and ids are listed once. An empty benchmark marks nothing. ``into`` must be a new name.

    A benchmark of one block marks the documents in place. Of a larger one, every block but the last is looked
    for in a pass of its own, which stores what it finds and then gives up its index, so that no task
    ever holds more than one block. Findings are joined to the documents by a digest of the text.
    """
    text = F.col(text_col).cast("binary")

    def index(block: tuple[list, list]) -> Broadcast:
        windows = WindowIndex(*block, window)
        windows.order_by_rarity(count_words(docs, text_col, windows.vocabulary))
        return docs.sparkSession.sparkContext.broadcast(windows)

    blocks = _blocks(benchmark, item_id_col, item_text_col, block_items)
    block, found = next(blocks, ([], [])), []
    for following in blocks:
        shared = index(block)
        found.append(stored(docs.select(F.sha2(text, 256).alias("digest"), _marks_udf(shared)(text).alias("m"))
                            .where(F.size("m.spans") > 0).dropDuplicates(["digest"]), "decontamination", "found"))
        shared.destroy()
        block = following
    marked = docs.withColumn(into, _marks_udf(index(block))(text))
    if not found:
        return marked
    digest, spans, items = free_names(marked, "digest", "earlier_spans", "earlier_items")
    earlier = stored(reduce(DataFrame.unionByName, found).groupBy(F.col("digest").alias(digest)).agg(
        F.flatten(F.collect_list("m.spans")).alias(spans), F.flatten(F.collect_list("m.item_ids")).alias(items)),
        "decontamination", "earlier")
    marks = F.col(into)
    return marked.withColumn(digest, F.sha2(text, 256)).join(earlier, digest, "left").withColumn(into, F.when(
        F.col(spans).isNull(), marks).otherwise(F.struct(
            marks["n_words"].alias("n_words"), merge_spans(F.concat(marks["spans"], spans)).alias("spans"),
            F.array_sort(F.array_distinct(F.concat(marks["item_ids"], items))).alias("item_ids")))).select(*marked.columns)


def merge_spans(spans: Column) -> Column:
    """Join overlapping and touching ``(start, stop)`` spans of an array into disjoint ones in order."""
    def add(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        joined = F.struct(last["start"].alias("start"), F.greatest(last["stop"], span["stop"]).alias("stop"))
        return F.when((F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["stop"] >= span["start"]),
                      F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(joined))
                      ).otherwise(F.concat(done, F.array(span)))
    return F.aggregate(F.array_sort(spans), F.slice(spans, 1, 0), add)


def _marks_udf(index):
    @F.arrow_udf(MARKS)
    def marks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.struct([("n_words", pa.int64()),
                          ("spans", pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))),
                          ("item_ids", pa.list_(pa.string()))])
        for texts in batches:
            rows = [row for part in slices(texts) for row in index.value.marks(part)]
            yield pa.array(rows, type=kind)

    return marks.asNondeterministic()  # evaluated once, also where filters and projections use it twice


def hit_words(marks: Column) -> Column:
    """How many words lie in the spans."""
    return F.aggregate(marks["spans"], F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])


def is_contaminated(marks: Column, min_share: float = MIN_SHARE) -> Column:
    """Whether benchmark passages make up at least ``min_share`` of a document's words."""
    n = hit_words(marks)
    return (n > 0) & (n >= F.lit(min_share) * marks["n_words"])
