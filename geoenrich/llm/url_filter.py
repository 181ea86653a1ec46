"""Allow or block pages by their URL with an index of pattern rules.

Each rule holds a regular expression and the literal tokens that every URL it fits must contain. A
rule is filed under the rarest of its tokens, counted over the URLs to be judged. A URL's tokens
fetch its few candidate rules, and only their expressions run, so the work per URL hardly grows
with the number of rules.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
RULES_PER_BLOCK = 100_000


@dataclass(frozen=True)
class Rule:
    """``pattern`` is searched in host and path together; of the rules that fit, the highest ``rank`` wins."""

    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    rank: int


def site_rule(verdict: str, site: str) -> Rule:
    """A rule for a host, its subdomains and the paths that start as given, written like ``example.org/en/``.

    Longer rules win over shorter ones.
    """
    host, slash, path = site.partition("/")
    complete = re.findall(r"[a-z0-9]+(?=[^A-Za-z0-9])", f"{host}/{slash}{path}".lower())
    return Rule(site, verdict, rf"^(?:[^/?#]*\.)?{re.escape(host)}{re.escape(slash + path)}",
                tuple(complete), 1000 + len(site))


def topic_rule(word: str) -> Rule:
    """Block hosts that have ``word`` as a part of their name, unless a site rule fits."""
    return Rule(word, BLOCK, rf"^(?:[^/]*[.-])?{re.escape(word)}[.-]", (word,), len(word))


# Words in host names of gambling, pharmacy and advertising sites.
SPAM_TOPICS = tuple(map(topic_rule, (
    "ads", "adserver", "bet", "bets", "betting", "casino", "casinos", "jackpot", "pills", "poker", "porn", "slots",
    "track", "tracker", "viagra", "xxx")))


def url_host(url: Column) -> Column:
    """The text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A to Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; empty for a null or a text without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def _token_counts(urls: DataFrame, address: Column, rules: Sequence[Rule]) -> dict[str, int]:
    """In how many addresses each token of the rules occurs."""
    vocabulary = sorted({t for r in rules for t in r.tokens})
    if not vocabulary:
        return {}
    known = urls.sparkSession.createDataFrame([(t,) for t in vocabulary], "token string")
    tokens = urls.select(F.explode(F.array_distinct(F.split(F.lower(address), "[^a-z0-9]+"))).alias("token"))
    counts = tokens.groupBy("token").count().join(known, "token")
    return {r["token"]: r["count"] for r in counts.toLocalIterator()}


class RuleIndex:
    """Rules filed under their rarest token; rules without tokens are tried on every URL."""

    def __init__(self, rules: Sequence[Rule], counts: dict[str, int]):
        self.by_token: dict[str, list[Rule]] = defaultdict(list)
        for rule in rules:
            rarest = min(rule.tokens, key=lambda t: (counts.get(t, 0), t), default="")
            self.by_token[rarest].append(rule)
        self.by_token = dict(self.by_token)

    def best(self, address: str) -> Rule | None:
        """The highest-ranked rule that fits; of equal ranks the first name."""
        found = None
        for token in {"", *re.split("[^a-z0-9]+", address.lower())}:
            for rule in self.by_token.get(token, ()):
                if (found is None or (-rule.rank, rule.name) < (-found.rank, found.name)) \
                        and re.search(rule.pattern, address):
                    found = rule
        return found


def judge_urls(urls: DataFrame, url_col: str, rules: Sequence[Rule]) -> Column:
    """A struct column for ``urls``: ``host``, ``path``, and the fitting rule's ``rule`` and ``verdict``.

    Rule and verdict are null where no rule fits. A null URL, and a text without ``://``, has an
    empty host and path. Rules are indexed in blocks of bounded size; the best of all blocks wins.
    """
    url = F.col(url_col)
    host, path = url_host(url), url_path(url)
    address = F.concat(host, path)
    counts = _token_counts(urls, address, rules)
    spark, found = urls.sparkSession, []
    for i in range(0, max(len(rules), 1), RULES_PER_BLOCK):
        index = spark.sparkContext.broadcast(RuleIndex(rules[i:i + RULES_PER_BLOCK], counts))
        found.append(_best_udf(index)(address))
    # Structs compare field by field: the highest rank, then the first name by its place in the order.
    order = F.array_sort(F.array(*found)) if len(found) > 1 else F.array(*found)
    return F.struct(host.alias("host"), path.alias("path"), order[0]["rule"].alias("rule"),
                    order[0]["verdict"].alias("verdict"))


def _best_udf(index):
    @F.arrow_udf("minus_rank long, rule string, verdict string")
    def best(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for addresses in batches:
            rules = [index.value.best(a) for a in addresses.to_pylist()]
            yield pa.StructArray.from_arrays([
                pa.array([-r.rank if r else 1 for r in rules], pa.int64()),
                pa.array([r.name if r else None for r in rules], pa.string()),
                pa.array([r.verdict if r else None for r in rules], pa.string()),
            ], names=["minus_rank", "rule", "verdict"])

    return best.asNondeterministic()
