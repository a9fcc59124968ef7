"""URL filtering by host and path rules, and by a classifier for the rest.

The classifier is a logistic regression on hashed character n-grams of host
and path. It is trained on a small labelled table of URLs.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placelink.llm.columns import add_columns, utf8

BUCKETS = 1 << 16
SIZES = (3, 4, 5)

# Words in the names of unwanted sites, by kind: gambling, adult, drug sale, advertising and tracking, spam and link
# sale, fraud, pirated software.
BLOCKED_WORDS = """
casino slots jackpot roulette poker blackjack betting bets bookmaker wager gambling
porn xxx sex escort nude hentai erotic camgirls adult fetish
viagra cialis xanax steroids pills tramadol weightloss painkillers
adserver ads popunder banner-ads clicktracker tracking pixeltrack doubleads affiliate-clicks
spam backlinks link-exchange traffic-bot bulk-email linkfarm buy-followers
payday-loans get-rich bitcoin-doubler replica-watches prize-claim account-verify lottery-winner phishing
warez keygen cracked serial-keys torrents malware
""".split()
# Words in the names of ordinary sites, by kind: public life, learning, news, leisure, trade, places, people, computing,
# and common words of English, German, French and Spanish.
ALLOWED_WORDS = """
parliament council ministry hospital clinic police court embassy charity transport railway airport
library museum school university college academy research science history physics language dictionary
news times journal herald magazine radio weather stories letters review
garden recipes cooking football cycling hiking theatre cinema music orchestra painting photography chess sailing
bakery furniture clothing books hardware insurance bank kitchen plumbing restaurant hotel winery farm market
river mountain valley harbour village island forest bridge castle street northern southern
anderson schneider moreau garcia rossi thompson peters brothers family wedding children
software database compiler network security support forum wiki archive maps track records
the-other with-them together nothing thinking whether another something between through without
gesellschaft werkstatt zeitung wissenschaft freiwillige bibliothek wohnung nachrichten
maison voyage entreprise quartier association bonjour lumiere
ciudad noticias trabajo escuela cultura viajes
""".split()
# Words that both kinds of sites use, and paths, which say nothing about a site.
COMMON_WORDS = "online free best shop world my club daily win cheap".split()
PATHS = "|en/|about.html|news/12|de/archive/340|index.php|fr/7.html|search/results".split("|")


def labelled_urls(words: Iterable[str]) -> list[str]:
    """URLs without scheme of invented sites: each word alone, with its neighbour and with a common word."""
    words = list(words)
    names = [name for i, word in enumerate(words) for name in (
        word, f"{word}-{words[i - 1]}", f"{COMMON_WORDS[i % len(COMMON_WORDS)]}-{word}",
        f"{word}{COMMON_WORDS[(i + 3) % len(COMMON_WORDS)]}")]
    return [f"{name}.test/{PATHS[i % len(PATHS)]}" for i, name in enumerate(names)]


@dataclass(frozen=True)
class Rule:
    """``verdict`` (block or allow) for ``site``, a host followed by the start of a path."""

    verdict: str
    site: str


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (ASCII letters lower-cased) and path of a URL; both empty without ``://``."""
    url = F.coalesce(url.cast("string"), F.lit(""))
    part = lambda pattern: F.regexp_extract(url, r"(?s)\A.*?://" + pattern, 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(part("([^/?#]*)"), upper, lower), part("[^/?#]*([^?#]*)")


def matching_rule(host: Column, path: Column, rules: Iterable[Rule], value) -> Column:
    """``value(rule)`` of the longest rule that fits, else null. A rule fits its
    host and all subdomains, on paths that start with the rule's."""
    found = []
    for rule in sorted(rules, key=lambda r: (-len(r.site), r.site)):
        name, slash, start = rule.site.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found.append(F.when(fits, F.lit(value(rule))))
    return F.coalesce(*found, F.lit(None).cast("string"))


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every n-gram of every text, and the text it belongs to."""
    data, offsets = utf8(texts)
    buckets, rows = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    row = np.searchsorted(offsets, np.arange(len(data)), side="right") - 1
    value = np.zeros(len(data), np.uint32)
    for size in range(1, max(SIZES) + 1):
        if len(data) < size:
            break
        value = value[:len(data) - size + 1] * np.uint32(0x01000193) + data[size - 1:]
        if size in SIZES:
            whole = row[:len(value)] == row[size - 1:]
            mixed = ((value ^ (value >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(16)
            buckets.append(mixed[whole].astype(np.int64) % BUCKETS)
            rows.append(row[:len(value)][whole])
    return np.concatenate(buckets), np.concatenate(rows)


def _site(host: str, path: str) -> str:
    return f"^{host}$ {path}"


def train(blocked: Iterable[str] = tuple(labelled_urls(BLOCKED_WORDS)),
          allowed: Iterable[str] = tuple(labelled_urls(ALLOWED_WORDS)),
          rounds: int = 300, rate: float = 0.5, decay: float = 1e-3, prior: float = 0.1) -> np.ndarray:
    """Weights of the n-gram buckets, then the intercept. URLs are given without scheme.

    The intercept is fixed by ``prior``, the share of unwanted sites to expect,
    so that a site without any known n-gram is allowed.
    """
    blocked, allowed = list(blocked), list(allowed)
    sites = [_site(*(u.partition("/")[0], "/" + u.partition("/")[2])) for u in blocked + allowed]
    label = np.array([1.0] * len(blocked) + [0.0] * len(allowed))
    bucket, row = _features(pa.array(sites))
    scale = 1 / np.sqrt(np.maximum(np.bincount(row, minlength=len(sites)), 1))
    weights = np.zeros(BUCKETS + 1)
    weights[-1] = np.log(prior / (1 - prior))
    for _ in range(rounds):
        score = np.bincount(row, weights[bucket], len(sites)) * scale + weights[-1]
        error = 1 / (1 + np.exp(-score)) - label
        weights[:-1] -= rate * (np.bincount(bucket, (error * scale)[row], BUCKETS) + decay * weights[:-1])
    return weights


def judge_urls(pages: DataFrame, rules: Iterable[Rule], weights: np.ndarray, url: str = "url",
               keep: list[str] | None = None) -> DataFrame:
    """``pages`` plus ``host``, ``path``, ``rule`` (the fitting rule's site or
    null), ``block_score`` (the classifier's probability) and ``verdict``.

    The longest fitting rule decides; other URLs are blocked from a
    probability of 0.5. Null URLs have an empty host and path and no n-gram,
    and are judged by the same classifier.
    """
    columns = [c for c in (pages.columns if keep is None else keep)
               if c.lower() not in ("host", "path", "rule", "verdict", "block_score")]
    host, path = host_and_path(F.col(url))
    rows = pages.select(*[F.col(f"`{c}`") for c in columns], host.alias("host"), path.alias("path"))
    rows = rows.withColumn("_site", F.concat(F.lit("^"), "host", F.lit("$ "), "path"))
    shared = pages.sparkSession.sparkContext.broadcast(weights)

    def make():
        def compute(texts: pa.Array) -> list:
            bucket, row = _features(texts)
            n = np.maximum(np.bincount(row, minlength=len(texts)), 1)
            score = np.bincount(row, shared.value[bucket], len(texts)) / np.sqrt(n) + shared.value[-1]
            return [1 / (1 + np.exp(-score))]
        return compute
    scored = add_columns(rows, "_site", make, "block_score double", [*columns, "host", "path"])
    h, p, rules = F.col("host"), F.col("path"), list(rules)
    return scored.select("*", matching_rule(h, p, rules, lambda r: r.site).alias("rule"), F.coalesce(
        matching_rule(h, p, rules, lambda r: r.verdict),
        F.when(F.col("block_score") >= 0.5, "block").otherwise("allow")).alias("verdict"))
