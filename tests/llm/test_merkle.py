"""The manifest against a plain recursive one over small made-up documents."""

from __future__ import annotations

import random
import zlib
from hashlib import sha256

import pytest

from geoenrich.llm import merkle, queries

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, up string, size long"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf(doc: tuple) -> str:
    doc_id, text, lang, source, n_chars = doc[:5]
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def climb(nodes: list[str], at: int, own: str) -> tuple[str, str, str]:
    """The top digest of ``nodes``, the siblings of node ``at`` on the way, and the top that ``own`` in its place leads to."""
    siblings = ""
    while len(nodes) > 1:
        run = nodes[at // 16 * 16:][:16]
        left, right = "".join(run[:at % 16]), "".join(run[at % 16 + 1:])
        siblings, own = siblings + left + right, digest(left + own + right)
        nodes, at = [digest("".join(nodes[i:i + 16])) for i in range(0, len(nodes), 16)], at // 16
    return nodes[0], siblings, own


def lowered(text):
    return text and "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def expected(docs: list[tuple]) -> set[tuple]:
    def order(v):
        return v is not None, v.encode() if isinstance(v, str) else v or 0

    sources = sorted({d[3] for d in docs}, key=order)
    rows = {s: sorted((d for d in docs if d[3] == s), key=lambda d: (order(d[0]), leaf(d))) for s in sources}
    leaves = {s: [leaf(d) for d in rows[s]] for s in sources}
    tops = [climb(leaves[s], 0, "")[0] for s in sources]
    out = set()
    for k, s in enumerate(sources):
        for i, d in enumerate(rows[s]):
            changed = d[0] is not None and zlib.crc32(str(d[0]).encode()) % 5 == 0
            subroot, low, own = climb(leaves[s], i, leaf((d[0], lowered(d[1]), *d[2:])) if changed else leaf(d))
            root, high, folded = climb(tops, k, own)
            out.add((d[0], leaf(d), subroot, root, digest(low + high), folded, folded == root))
    return out


def documents(sizes: dict) -> list[tuple]:
    draw, out = random.Random(3), []
    for source, size in sizes.items():
        for _ in range(size):
            text = draw.choice([None, "", "Some Text É", "no capitals", "ÄÖ only", "W" * draw.randrange(50)])
            out.append((len(out) * 7919 % 100_003, text, draw.choice(["en", None]), source, draw.choice([None, 3]), "x", 1))
    return out


@pytest.mark.parametrize("sizes", [
    {"b": 300, None: 17, "a": 16, "é": 1, "z": 33, "": 1}, {"only": 20}, {"only": 1}, {"a": 1, "b": 1},
    {f"s{i}": 1 + i % 3 for i in range(40)}])
def test_matches_plain_tree(spark, tmp_path, monkeypatch, sizes):
    monkeypatch.setattr(merkle, "CLIMBERS", 4)
    docs = documents(sizes)
    spark.createDataFrame(docs, SCHEMA).repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    got = [tuple(r) for r in queries.manifest_check(spark, str(tmp_path)).collect()]
    assert len(got) == len(docs) and set(got) == expected(docs)


def test_repeated_rows_and_null_ids(spark, tmp_path):
    docs = documents({"a": 20, "b": 3})
    docs += [docs[0], docs[0], (None, "No Id", "en", "a", 5, "x", 1), (None, "Other", None, None, None, "x", 1)]
    spark.createDataFrame(docs, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    got = [tuple(r) for r in queries.manifest_check(spark, str(tmp_path)).collect()]
    assert len(got) == len(docs) and set(got) == expected(docs)


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert queries.manifest_check(spark, str(tmp_path)).count() == 0
