"""URL rules, source mixing and token files on small tables built here."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from geoenrich.llm import mixing, token_files, url_filter

RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"),
         ("block", "com/de/"), ("allow", "b.com/de/")]


def judge(url):
    if url is None or "://" not in url:
        return "", "", None, None
    rest = url.split("://", 1)[1]
    host, path = re.match(r"([^/?#]*)([^?#]*)", rest, re.S).groups()
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fit = [(len(s), s, v) for v, s in RULES
           if (host == s.split("/")[0] or host.endswith("." + s.split("/")[0])) and path.startswith(s[s.index("/"):])]
    return (host, path, *(max(fit)[1:] if fit else (None, None)))


def test_url_rules_match_brute_force(spark, monkeypatch):
    rng = random.Random(1)
    urls = [None, "", "no scheme", "http://", "http://org", "http://org/", "https://Example.ORG/es/?a=/de/", "a://b://c/",
            "http://xexample.org/en/1", "http://example.org:80/en/1", "x" * 50_000 + "://a.com/de/"]
    urls += [f"http{rng.choice(['', 's'])}://{rng.choice(['', 'www.', 'm.'])}{rng.choice(['example.org', 'b.com', 'c.net'])}"
             f"{rng.choice(['/', ''])}{rng.choice(['en/1', 'en/12/x', 'es/', 'de/4#top', 'fr/?q', 'de', ''])}" for _ in range(200)]
    frame = spark.createDataFrame([(u, "clash") for u in urls], "url string, host string")
    for size in (100, 2):
        monkeypatch.setattr(url_filter, "RULES_PER_BLOCK", size)
        judged = url_filter.judge_urls(frame, "url", [url_filter.site_rule(v, s) for v, s in RULES])
        for r in frame.select("url", judged.alias("j")).collect():
            assert tuple(r.j) == judge(r.url), r.url[:80]
    topic = url_filter.judge_urls(frame, "url", [])
    assert frame.limit(0).select(topic).count() == 0


def test_spam_topics_block_host_names_only(spark):
    frame = spark.createDataFrame([("http://m.casino-win.example.com/en",), ("http://a.example/casino-win.x",)], "url string")
    judged = frame.select(url_filter.judge_urls(frame, "url", url_filter.SPAM_TOPICS).alias("j")).collect()
    assert [r.j.verdict for r in judged] == ["block", None]


def test_mix_reaches_targets(spark):
    rng = random.Random(2)
    rows = [(i, "w " * rng.randrange(40), rng.choice(["a", "b", "b", "b", "b", "c", None]), "x") for i in range(3000)]
    rows += [(5000, None, "a", "x"), (5001, "", "empty", "x"), (None, "some words", "a", "x"), rows[0]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, mix_copy string")
    taken = Counter()
    mixed = mixing.mix(docs, [5.0, 2.0, 1.0])
    assert mixed.columns == docs.columns
    for r in mixed.collect():
        taken[r.source] += len((r.text or "").split())
    size = defaultdict(int)
    for _, text, source, _ in rows:
        size[source] += len((text or "").split())
    names = sorted((s for s in size if s is not None)) + [None]
    weight = {s: [5, 2, 1][i % 3] for i, s in enumerate(names)}
    target, left, free = {}, 1.5 * sum(size.values()), set(names)
    while free:
        level = left / sum(weight[s] for s in free)
        full = {s for s in free if weight[s] * level >= 2 * size[s]}
        if not full:
            target |= {s: weight[s] * level for s in free}
            break
        target |= {s: 2 * size[s] for s in full}
        left -= sum(2 * size[s] for s in full)
        free -= full
    for s in names:
        assert abs(taken[s] - target[s]) <= 40, s
    again = mixing.mix(docs.repartition(7), [5.0, 2.0, 1.0])
    assert Counter(map(tuple, again.collect())) == Counter(map(tuple, mixed.collect()))
    assert mixing.mix(docs.limit(0), [1.0]).count() == 0


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_token_files_round_trip(spark, tmp_path, tokenizer_file):
    from tokenizers import Tokenizer

    rng = random.Random(3)
    bits = ["word", " ", "  ", "\n", "é", "\u00a0", "'s", "don't", "12", ".", ",", "<|endoftext|>", "日本", "\t", "_", "-"]
    rows = [(i * 7 % 500, "".join(rng.choice(bits) for _ in range(rng.randrange(60)))) for i in range(500)]
    rows += [(900, None), (901, ""), (902, "long text, " * 60_000), (3, "again"), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("part", F.lit("clash"))
    token_files.write_token_files(docs.repartition(5), str(tmp_path / "tokens"), tokenizer_file)
    read = token_files.read_token_files(spark, str(tmp_path / "tokens"))
    plain = Tokenizer.from_file(tokenizer_file)
    start = 0
    got = read.withColumn("crc", token_files.ids_crc32(F.col("ids"))).orderBy("start").collect()
    for r, (doc_id, text) in zip(got, sorted(rows, key=lambda x: (x[0] is not None, x[0] or 0, x[1] or "")), strict=True):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        assert (r.doc_id, r.start, r.n_tokens, list(r.ids)) == (doc_id, start, len(ids), ids)
        assert r.crc == zlib.crc32(np.array(ids, dtype="<u4").tobytes())
        start += len(ids)
    assert read.where("doc_id = 901").select("ids").first().ids == [2]


def test_token_files_of_nothing(spark, tmp_path, tokenizer_file):
    none = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_token_files(none, str(tmp_path / "none"), tokenizer_file)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_pieces_encode_like_whole_texts(tokenizer_file):
    """Random strings, made up for the test, of the characters at which texts are cut."""
    import random

    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer_file)
    with open(tokenizer_file, encoding="utf-8") as f:
        encoder = token_files.PieceEncoder(f.read(), 2)
    draw = random.Random(1)
    parts = [*"ab1 \n\t.,!'\0\x1c\xa0é中", " a", "'ll", "  ", "<|endoftext|>"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 9))) for _ in range(5_000)]
    for text, coded in zip(texts, encoder.encode(texts), strict=True):
        ids = [*plain.encode(text, add_special_tokens=False).ids, 2]
        assert coded == b"".join(i.to_bytes(4, "little") for i in ids), text


def test_runs_of_letters_need_no_search_for_splits(tokenizer_file):
    """Random words and punctuation, made up for the test; only what is no run of letters is searched for splits."""
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer_file)
    with open(tokenizer_file, encoding="utf-8") as f:
        encoder = token_files.PieceEncoder(f.read(), 2)
    searched = []

    class Recorder:
        def encode(self, pieces, **options):
            searched.extend(pieces)
            return plain.encode(pieces, **options)

    encoder.tokenizer = Recorder()
    draw = random.Random(2)
    word = lambda: "".join(draw.choices("abcdeXYZ\u00e9\u00df\u0142", k=draw.randint(1, 12)))
    texts = ["".join(draw.choice(["", " "]) + word() + draw.choice(["", ",", ".\n", "***", "'", "\u00d7", " ", "7"])
                     for _ in range(draw.randint(0, 40))) for _ in range(400)]
    for text, coded in zip(texts, encoder.encode(texts), strict=True):
        ids = [*plain.encode(text, add_special_tokens=False).ids, 2]
        assert coded == b"".join(i.to_bytes(4, "little") for i in ids), text
    assert searched
    assert not [p for p in searched if p.removeprefix(" ").isalpha()]
