"""Document fingerprints that reflect edit distance: Order MinHash in DataFrame functions.

A text's k-mers are runs of words, numbered by occurrence, so that repeats count. Every numbered k-mer
gets a random rank and falls into one of a fixed number of slots. In each slot the two lowest ranks are
selected and put back in text order, and the hash of that tuple is the slot's entry. Entries agree
where two texts share the same k-mers in the same order; moving passages changes them, unlike plain
MinHash.

Everything is built from SQL array functions. K-mers are packed into one integer each (hash, then
position), so sorting an array of integers groups equal k-mers in text order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KMER_WORDS = 3
SLOT_BITS = 5          # 32 slots
_PLACE_BITS = 28       # word positions up to 268 million
_PLACES = (1 << _PLACE_BITS) - 1
_RANK_SHIFT = 64 - SLOT_BITS
_FIRST_KEY = -(1 << 63)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it several times."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def fingerprint(text: Column, kmer_words: int = KMER_WORDS) -> Column:
    """The entries of a text's slots as an array of integers; slots without k-mers have none.

    Words are separated by white space. A text of fewer words than a k-mer is one k-mer; null counts
    as empty. Equal texts have equal fingerprints.
    """
    words = F.transform(F.split(F.coalesce(text, F.lit("")), r"\s+"), lambda w: F.xxhash64(w))

    def kmers(hashes: Column) -> Column:
        """Each k-mer as hash and place; runs that would pass the end are left out."""
        last = F.greatest(F.size(hashes) - kmer_words, F.lit(0))
        return F.sort_array(F.transform(F.slice(hashes, 1, last + 1), lambda h, i: F.shiftleft(
            F.xxhash64(h, *[F.get(hashes, i + k) for k in range(1, kmer_words)]), _PLACE_BITS).bitwiseOR(i.cast("long"))))

    def differs(a: Column, b: Column) -> Column:
        return F.shiftrightunsigned(a.bitwiseXOR(b), _PLACE_BITS) != 0

    def ranked(kmer: Column, occurrence: Column) -> Column:
        rank = F.xxhash64(F.shiftright(kmer, _PLACE_BITS), occurrence)
        return rank.bitwiseAND(~_PLACES).bitwiseOR(kmer.bitwiseAND(_PLACES))

    def numbered(sorted_kmers: Column) -> Column:
        """Rank every k-mer by its hash and its occurrence, the distance from its first equal."""
        starts = F.filter(F.transform(sorted_kmers, lambda x, i: F.when(
            (i == 0) | differs(x, F.get(sorted_kmers, i - 1)), i)), lambda i: i.isNotNull())

        def runs(begin: Column) -> Column:
            return F.flatten(F.transform(begin, lambda b, j: F.transform(
                F.slice(sorted_kmers, b + 1, F.coalesce(F.get(begin, j + 1), F.size(sorted_kmers)) - b),
                lambda x, o: ranked(x, o))))

        return _let(starts, lambda begin: F.when(
            F.size(begin) == F.size(sorted_kmers), F.transform(sorted_kmers, lambda x: ranked(x, F.lit(0)))
        ).otherwise(runs(begin)))

    def slot(x: Column) -> Column:
        return F.shiftrightunsigned(x, _RANK_SHIFT)

    def entries(ranks: Column) -> Column:
        """Per slot, hash its two lowest ranks in text order."""
        def entry(x: Column, i: Column) -> Column:
            follower = F.get(ranks, i + 1)
            second = F.when(slot(follower) == slot(x), follower)
            value = [F.shiftright(v, _PLACE_BITS) for v in (x, second)]
            place = [v.bitwiseAND(_PLACES) for v in (x, second)]
            pair = F.when(place[0] > place[1], F.xxhash64(value[1], value[0])).otherwise(F.xxhash64(*value))
            first = (i == 0) | (slot(F.get(ranks, i - 1)) != slot(x))
            return F.when(first, F.shiftleft(slot(x), 32 - SLOT_BITS).bitwiseOR(
                F.shiftrightunsigned(pair, 32 + SLOT_BITS)))

        return F.filter(F.transform(ranks, entry), lambda e: e.isNotNull())

    return _let(words, lambda hashes: _let(kmers(hashes), lambda found: _let(
        F.sort_array(numbered(found)), entries)))


def likeness(a: Column, b: Column) -> Column:
    """The share of slots, of those that either fingerprint fills, whose entries agree (0 to 1)."""
    slots = [F.transform(x, lambda e: F.shiftright(e, 32 - SLOT_BITS)) for x in (a, b)]
    return F.size(F.array_intersect(a, b)) / F.greatest(F.size(F.array_union(*slots)), F.lit(1))


def as_text(entries: Column) -> Column:
    """A fingerprint as hexadecimal text, eight digits per entry."""
    return F.array_join(F.transform(entries, lambda e: F.lower(F.lpad(F.hex(e), 8, "0"))), "")


def with_next(docs: DataFrame, ids: DataFrame, id_col: str, order_col: str, carried: list[str],
              blocks: int) -> DataFrame:
    """Add ``next_<column>`` for the ``carried`` columns: their values in the next row by id; after the last, the first.

    Rows are dealt by ranges of ids, and each range also receives the first row of the one after it,
    so no task sees more than a range. Null ids come first; rows of equal ids follow ``order_col``.
    ``ids`` holds the same ids and is read twice to find the ranges, so it should be cheap to read.
    """
    key = F.coalesce(F.col(id_col).cast("long"), F.lit(_FIRST_KEY))
    cuts = ids.agg(F.percentile_approx(key, [i / blocks for i in range(1, blocks)] or [0.5], 100 * blocks)
                    .alias("cuts")).first()["cuts"] or []
    bounds = sorted(set(cuts))
    block = F.size(F.filter(F.array(*map(F.lit, bounds)), lambda b: b <= key)) if bounds else F.lit(0)
    firsts = sorted((r["first"], r["block"]) for r in
                    ids.groupBy(block.alias("block")).agg(F.min(key).alias("first")).collect())
    before = {first: firsts[i - 1][1] for i, (first, _) in enumerate(firsts)}
    own = F.struct(block.alias("block"), F.lit(False).alias("guest"))
    places = F.array(own)
    if before:
        guest_of = F.element_at(F.create_map(*[F.lit(x) for pair in before.items() for x in pair]), key)
        places = F.when(key.isin(list(before)), F.array(own, F.struct(guest_of.alias("block"), F.lit(True).alias("guest")))
                        ).otherwise(places)
    order = Window.partitionBy("at.block").orderBy("at.guest", key, order_col)
    dealt = docs.withColumn("at", F.explode(places))
    return dealt.withColumns({f"next_{c}": F.lead(c).over(order) for c in carried}).where("not at.guest").drop("at")


def edited(text: Column, following: Column) -> Column:
    """``text`` with its last quarter of code points replaced by the first as many of ``following``."""
    quarter = F.floor(F.char_length(text) / 4).cast("int")
    return F.concat(F.substring(text, F.lit(1), F.char_length(text) - quarter), F.substring(following, F.lit(1), quarter))


def compare_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  blocks: int | None = None) -> DataFrame:
    """Fingerprint every document and an edited version, and compare it with that and with the next document.

    Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``,
    ``near_edited`` and ``near_next``. A null text is empty. An empty table gives an empty result.
    """
    blocks = blocks or 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    marked = texts.withColumn("marks", F.explode(F.array(fingerprint(F.col("text")))))
    pairs = with_next(marked, texts.select("doc_id"), "doc_id", "text", ["text", "marks"], blocks).select(
        "doc_id", "marks", "next_marks", F.char_length("text").cast("long").alias("n_chars"),
        F.explode(F.array(edited(F.col("text"), F.col("next_text")))).alias("edited"))
    # An exploded array of one element is a step of its own, so each fingerprint is worked out once.
    done = pairs.withColumn("edited_marks", F.explode(F.array(fingerprint(F.col("edited")))))
    return done.select(
        "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        as_text(F.col("marks")).alias("fingerprint"), as_text(F.col("edited_marks")).alias("edited_fingerprint"),
        likeness(F.col("marks"), F.col("edited_marks")).alias("near_edited"),
        likeness(F.col("marks"), F.col("next_marks")).alias("near_next"))
