"""The byte-pair encoder against the tokenizers library, and its lookahead against brute force."""

from __future__ import annotations

import itertools
import os
import random
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from geoenrich.llm import bpe, queries


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


@pytest.fixture(scope="module")
def library(definition):
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition)


def plain_bpe(word: str, merges: list[tuple[str, str]]) -> list[str]:
    tokens = list(word)
    while True:
        ranks = [merges.index(p) if p in merges else len(merges) for p in itertools.pairwise(tokens)]
        if not ranks or min(ranks) == len(merges):
            return tokens
        i = ranks.index(min(ranks))
        tokens[i:i + 2] = [tokens[i] + tokens[i + 1]]


def test_lookahead_makes_tokens_final():
    draw = random.Random(4)
    for _ in range(60):
        tokens, merges = list("abc"), []
        while len(merges) < 6:
            pair = draw.choice(tokens), draw.choice(tokens)
            if "".join(pair) not in tokens:
                merges.append(pair)
                tokens.append("".join(pair))
        ahead = bpe.sufficient_lookahead(merges)
        for _ in range(40):
            word = "".join(draw.choices("abc", k=ahead + 12))
            cut = draw.randrange(ahead, len(word))
            final, whole = [], plain_bpe(word, merges)
            for token in plain_bpe(word[:cut], merges):
                if len("".join(final)) + len(token) > cut - ahead:
                    break
                final.append(token)
            assert whole[:len(final)] == final, (merges, word, cut)


def test_lookahead_needs_an_ordered_list():
    with pytest.raises(ValueError, match="before it is merged"):
        bpe.sufficient_lookahead([("ab", "c"), ("a", "b")])


PARTS = [*"abzAZ019 .,'-_<|>", "\n", "\t", "\r\n", "\x1c", "\x85", " ", " ", "é", "É", "́", "ß", "İ", "Σ", "ς",
         "ǅ", "²", "½", "中文", "ไทย", "한", "하", "😀", "‍", "'s", "'LL", "don't", "the", "ing", "  ",
         "<|endoftext|>", "<|startoftext|>", "<|EndOfText|>", "\0"]


def samples(count: int) -> list[str]:
    """Random strings, made up for the test, of characters that tokenizers treat in special ways."""
    draw = random.Random(6)
    return ["".join(draw.choices(PARTS, k=draw.randint(0, 12))) for _ in range(count)]


@pytest.mark.parametrize("window", [40, 1024])
def test_matches_library(definition, library, monkeypatch, window):
    monkeypatch.setattr(bpe, "WINDOW", window)
    monkeypatch.setattr(bpe, "KNOWN_WORDS", 3_000)
    draw = random.Random(7)
    texts = samples(8_000) + ["a" * 5_001, "ab" * 3_000, "".join(draw.choices("etaoins", k=9_000)), "é中" * 2_000, "." * 4_000]
    encoder, decoder = bpe.Encoder(definition), bpe.Decoder(definition)
    for begin in range(0, len(texts), 1_000):
        part = texts[begin:begin + 1_000]
        for text, ids in zip(part, encoder.encode(part), strict=True):
            plain = library.encode(text, add_special_tokens=False).ids
            assert ids == np.array(plain, dtype="<u4").tobytes(), text[:80]
            assert decoder.decode(ids) == library.decode(plain, skip_special_tokens=False)


def test_readable_text_comes_in_whole_characters(definition, monkeypatch):
    encoder, decoder = bpe.Encoder(definition), bpe.Decoder(definition, readable=True)
    (ids,) = encoder.encode(["Größe  中文 😀 it's\n1 <|endoftext|>"])
    wanted = "größe 中文 😀 it 's 1 <|endoftext|>"
    assert decoder.decode(ids) == wanted
    decoder.start()
    steps = [decoder.feed([i]) for i in np.frombuffer(ids, dtype="<u4").tolist()]
    assert "".join(steps) == wanted and "�" not in "".join(steps) and decoder.finish() == ""
    monkeypatch.setattr(bpe, "DECODED_IDS", 1)
    assert decoder.decode(ids) == wanted


def test_columns(spark, tmp_path, library, definition):
    texts = [None, "", "long text, " * 60_000, *samples(300)]
    frame = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    frame.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    for r in queries.token_round_trip(spark, str(tmp_path)).collect():
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        text = library.decode(ids, skip_special_tokens=False)
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (
            len(ids), sha256(np.array(ids, dtype="<u4").tobytes()).hexdigest(), sha256(text.encode()).hexdigest())
    file = queries.tokenizer_file("word_bpe_49k.json")
    ids = bpe.encode_text(F.col("text"), file)
    back = frame.limit(5).select("text", bpe.decode_ids(ids, file, readable=True).alias("back")).where("doc_id < 2")
    assert [r.back for r in back.collect()] == ["", ""]
    assert frame.limit(0).select(bpe.round_trip(F.col("text"), file)).count() == 0
    assert frame.limit(1).select(bpe.decode_ids(F.lit(None).cast("binary"), file).alias("x")).first().x is None
