"""Extract the main text of web pages with a linear-chain conditional random field.

A page is a sequence of leaf blocks, each of which is main text or not. Features are the tags and the
class and id words of a block's ancestors, and its own length, links and punctuation. The chain adds
that neighbouring blocks tend to agree. Weights are fitted on labelled pages by maximising their
likelihood, and Viterbi decoding picks the likeliest labels of a whole page at once.
"""

from __future__ import annotations

import math
import random
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoenrich.llm.page_blocks import Block, leaf_blocks

TRAINING_PAGES = 240
EPOCHS = 8
_MAIN_MARK = "\ue000"


def block_features(block: Block, first: bool, last: bool) -> list[str]:
    words = block.text.count(" ") + 1
    out = ["bias", f"words:{min(words.bit_length(), 7)}", f"own:{block.path[-1] if block.path else ''}"]
    out += [f"in:{t}" for t in set(block.path)]
    out += [f"name:{n}" for n in block.names]
    if block.linked * 2 > len(block.text):
        out.append("links")
    if block.text[-1] in ".!?…:;":
        out.append("sentence")
    if "©" in block.text[:40]:
        out.append("copyright")
    if first or last:
        out.append("edge")
    return out


class BlockTagger:
    """A two-label chain: feature weights speak for main text, ``stay`` for equal neighbours."""

    def __init__(self, weights: dict[str, float] | None = None, stay: float = 0.0):
        self.weights = defaultdict(float, weights or {})
        self.stay = stay

    def emissions(self, blocks: list[Block]) -> tuple[list[list[str]], list[float]]:
        features = [block_features(b, i == 0, i == len(blocks) - 1) for i, b in enumerate(blocks)]
        return features, [sum(self.weights.get(f, 0.0) for f in fs) for fs in features]

    def decode(self, blocks: list[Block]) -> list[bool]:
        """The likeliest labels (Viterbi); ties fall to the label "not main"."""
        if not blocks:
            return []
        _, scores = self.emissions(blocks)
        other, main, back = 0.0, scores[0], []
        for s in scores[1:]:
            back.append((main > other + self.stay, main + self.stay > other))
            other, main = max(other + self.stay, main), max(main + self.stay, other) + s
        label = main > other
        labels = [label]
        for to_other, to_main in reversed(back):
            label = to_main if label else to_other
            labels.append(label)
        return labels[::-1]

    def fit(self, pages: list[tuple[list[Block], list[bool]]], epochs: int = EPOCHS, rate: float = 0.5,
            penalty: float = 1e-3) -> BlockTagger:
        """Follow the gradient of the log-likelihood page by page, with step sizes that adapt per weight."""
        past: dict[str, float] = defaultdict(lambda: 1e-6)
        for _ in range(epochs):
            for blocks, labels in pages:
                features, scores = self.emissions(blocks)
                chances, agree = self._marginals(scores)
                slopes: dict[str, float] = defaultdict(float)
                for fs, label, p in zip(features, labels, chances, strict=True):
                    for f in fs:
                        slopes[f] += label - p
                slopes["stay"] = sum(a == b for a, b in zip(labels, labels[1:])) - agree
                for f, slope in slopes.items():
                    value = self.stay if f == "stay" else self.weights[f]
                    slope -= penalty * value
                    past[f] += slope * slope
                    value += rate * slope / math.sqrt(past[f])
                    if f == "stay":
                        self.stay = value
                    else:
                        self.weights[f] = value
        return self

    def _marginals(self, scores: list[float]) -> tuple[list[float], float]:
        """Forward-backward: each block's chance of being main, and the expected number of equal neighbours."""
        keep = math.exp(self.stay)
        odds = [math.exp(max(-30.0, min(30.0, s))) for s in scores]
        ahead, behind = [], [(1.0, 1.0)]
        a, b = 1.0, odds[0]
        for o in [*odds[1:], None]:
            total = a + b
            ahead.append((a / total, b / total))
            if o is not None:
                a, b = (ahead[-1][0] * keep + ahead[-1][1]), (ahead[-1][1] * keep + ahead[-1][0]) * o
        for o in reversed(odds[1:]):
            x, y = behind[-1]
            a, b = x * keep + y * o, x + y * o * keep
            behind.append((a / (a + b), b / (a + b)))
        behind.reverse()
        chances = [f[1] * g[1] / (f[0] * g[0] + f[1] * g[1]) for f, g in zip(ahead, behind, strict=True)]
        agree = 0.0
        for f, g, o in zip(ahead, behind[1:], odds[1:]):
            same, differ = keep * (f[0] * g[0] + f[1] * g[1] * o), f[0] * g[1] * o + f[1] * g[0]
            agree += same / (same + differ)
        return chances, agree


# Names that sites commonly give to the parts of a page, as class or id.
MAIN_NAMES = ("content", "post", "entry content", "article body", "story", "main", "text", "page content", "post body")
OTHER_PARTS = {
    "nav": ("menu", "navbar", "navigation", "breadcrumb", "nav", "topnav", "toc links"),
    "header": ("header", "site header", "masthead", "branding", "top"),
    "footer": ("footer", "site footer", "copyright", "bottom", "legal"),
    "aside": ("sidebar", "side", "widget", "related", "recommended", "trending", "popular posts"),
    "div": ("ad", "ads", "advert", "advertisement", "banner", "sponsored", "promo", "cookie notice", "consent", "notice",
            "alert", "popup", "modal", "share", "social", "newsletter", "subscribe", "paywall"),
    "section": ("comments", "comment", "comment list", "replies", "discussion", "responses", "reader comments"),
    "form": ("search", "login", "signup", "subscribe", "contact form", "feedback"),
}


def labelled_page(rng: random.Random) -> tuple[list[Block], list[bool]]:
    """A page whose labels are known because it is put together here from common page parts."""
    def words(low: int, high: int) -> str:
        text = " ".join("".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 8)))
                        for _ in range(rng.randint(low, high)))
        return text + rng.choice(["", ".", ".", "."])

    def named(tag: str, names: tuple[str, ...]) -> str:
        kind = rng.choice(["class", "id", "class"])
        return f'<{tag} {kind}="{rng.choice(names).replace(" ", rng.choice([" ", "-", "_"]))}">'

    def other() -> str:
        kind = rng.choice(list(OTHER_PARTS))
        plain = kind in ("nav", "header", "footer", "aside", "form") and rng.random() < 0.5
        tag = kind if plain or rng.random() < 0.5 else "div"
        start = f"<{kind}>" if plain else named(tag, OTHER_PARTS[kind])
        if kind == "nav" or rng.random() < 0.2:
            inner = "<ul>" + "".join(f'<li><a href="/">{words(1, 3)}</a></li>' for _ in range(rng.randint(2, 7))) + "</ul>"
        elif kind == "form":
            inner = f"<label>{words(1, 4)}</label><input><button>{words(1, 2)}</button>"
        elif kind == "footer":
            inner = rng.choice(["&copy; ", ""]) + words(2, 40)
        else:
            inner = "".join(rng.choice([f"<p>{words(1, 50)}</p>", f"<div>{words(1, 50)}</div>", words(1, 50)])
                            for _ in range(rng.randint(1, 4)))
        return f"{start}{inner}</{kind if plain else tag}>"

    def main() -> str:
        parts = [f"<h1>{_MAIN_MARK}{words(2, 14)}</h1>"] if rng.random() < 0.8 else []
        if parts and rng.random() < 0.15:
            parts = [f"<header>{parts[0]}</header>"]
        for _ in range(rng.randint(1, 9)):
            text = f"{_MAIN_MARK}{words(1, rng.choice([3, 20, 120]))}"
            parts.append(rng.choice([f"<p>{text}</p>"] * 8 + [f"<p><b>{text}<br>", f"<h2>{text}</h2>", f"<ul><li>{text}</li></ul>",
                                                             f"<blockquote>{text}</blockquote>", f"<div>{text}</div>",
                                                             f"<table><tr><td>{text}</td></tr></table>"]))
            if rng.random() < 0.08:
                parts.append(other())
        return "".join(parts)

    before, after = ("".join(other() for _ in range(rng.randint(0, 3))) for _ in range(2))
    style = rng.random()
    start, end = ("<article>", "</article>") if style < 0.45 else ("<main>", "</main>") if style < 0.6 else \
        (named("div", MAIN_NAMES), "</div>") if style < 0.9 else ("", "")
    blocks = leaf_blocks(f"<html><head><title>{words(2, 12)}</title></head><body>{before}{start}{main()}{end}{after}</body></html>")
    labels = [b.text.startswith(_MAIN_MARK) for b in blocks]
    for b in blocks:
        b.text = b.text.removeprefix(_MAIN_MARK)
    return blocks, labels


def trained_tagger(pages: int = TRAINING_PAGES, seed: int = 0) -> BlockTagger:
    """A tagger fitted on ``pages`` labelled pages."""
    rng = random.Random(seed)
    return BlockTagger().fit([labelled_page(rng) for _ in range(pages)])


def main_text(pages: DataFrame, html_col: str = "html", tagger: BlockTagger | None = None) -> Column:
    """The main text of each page: its main blocks in page order, joined by blank lines.

    Character references are decoded and white space inside a block is made single. A page without
    main text, and a null or empty page, gives an empty text. Nothing is cut.
    """
    tagger = tagger or trained_tagger()
    shared = pages.sparkSession.sparkContext.broadcast((dict(tagger.weights), tagger.stay))

    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local = BlockTagger(*shared.value)
        for batch in batches:
            texts = []
            for html in batch:
                blocks = leaf_blocks(html.as_py())
                texts.append("\n\n".join(b.text for b, keep in zip(blocks, local.decode(blocks), strict=True) if keep))
            yield pa.array(texts, pa.string())

    return extract.asNondeterministic()(F.col(html_col))
