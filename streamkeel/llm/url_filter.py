"""Allow or block urls: by rules on host and path, else by a model of their character n-grams."""

from __future__ import annotations

import string
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamkeel.llm.sampling import hash_fraction

NGRAMS = (3, 4, 5)
BINS = 1 << 18


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty for null or without ``://``."""
    known = F.when(F.instr(url, "://") > 0, F.regexp_extract(url, r"(?s)://(.*)", 1)).otherwise("")
    host = F.translate(F.regexp_extract(known, "^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(known, "^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule, such as ``example.net/en/``, that fits: its host or a subdomain, and its path's start."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):  # a longer rule is tested before the shorter ones
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def ngram_bins(host: str, path: str) -> np.ndarray:
    """The distinct hash bins of a url's character n-grams; those of host and path differ."""
    found = []
    for part, text in enumerate((f"^{host}$", f"^{path}$")):
        codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
        for n in NGRAMS:
            if len(codes) >= n:
                h = np.full(len(codes) - n + 1, 2 * n + part, np.uint64)
                for i in range(n):
                    h = (h ^ codes[i : len(codes) - n + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
                    h ^= h >> np.uint64(32)
                found.append(h)
    return np.unique(np.concatenate(found) % np.uint64(BINS)).astype(np.int64) if found else np.zeros(0, np.int64)


def fit_urls(urls: Iterable[tuple[str, str]], blocked: Iterable[bool], steps: int = 200, l2: float = 1e-4) -> np.ndarray:
    """Logistic regression weights over the bins, the bias last; by gradient descent with per-weight steps.

    Without urls every weight is zero, which allows everything.
    """
    bins = [ngram_bins(*u) for u in urls]
    y = np.array(list(blocked), float)
    weights = np.zeros(BINS + 1)
    if not bins:
        return weights
    row = np.repeat(np.arange(len(bins)), [len(b) + 1 for b in bins])
    col = np.concatenate([np.append(b, BINS) for b in bins])
    scale = 1 / np.sqrt(np.bincount(row))[row]
    past = np.full(BINS + 1, 1e-8)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.bincount(row, weights[col] * scale)))
        slope = np.bincount(col, ((p - y) / len(y))[row] * scale, BINS + 1) + l2 * weights
        past += slope**2
        weights -= 0.3 * slope / np.sqrt(past)
    return weights


def filter_urls(
    pages: DataFrame,
    rules: dict[str, str],
    labelled: DataFrame | None = None,
    url_col: str = "url",
    max_labelled: int = 20_000,
) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` added.

    ``rules`` maps each rule to ``allow`` or ``block``.  Urls that no rule fits
    are judged by the model, which learns from ``labelled`` (``url``,
    ``verdict``) or, without it, from the urls that the rules decide.  It learns
    from a sample of about ``max_labelled`` labelled urls, picked by hash.  Null
    urls, and those without a host, are judged like any other; existing columns
    of these names are replaced.
    """
    host, path = host_and_path(F.col(url_col))
    judged = pages.withColumns({"host": host, "path": path})
    judged = judged.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    by_rule = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        by_rule = F.when(F.col("rule") == rule, verdict).otherwise(by_rule)
    if labelled is None:
        known = judged.where("rule is not null").select("host", "path", by_rule.alias("verdict"))
    else:
        host, path = host_and_path(F.col("url"))
        known = labelled.where("verdict is not null").select(host.alias("host"), path.alias("path"), "verdict")
    share = min(1.0, max_labelled / max(1, known.count()))
    sample = known.where(hash_fraction("host", "path") < share)
    rows = sorted(tuple(r) for r in sample.limit(2 * max_labelled).collect())
    weights = fit_urls([r[:2] for r in rows], [r[2] == "block" for r in rows])
    sent = pages.sparkSession.sparkContext.broadcast(weights)

    @F.arrow_udf("double")
    def block_score(host: pa.Array, path: pa.Array) -> pa.Array:
        w, found = sent.value, []
        for h, p in zip(host.to_pylist(), path.to_pylist()):
            bins = ngram_bins(h, p)
            found.append((w[bins].sum() + w[BINS]) / np.sqrt(len(bins) + 1))
        return pa.array(1 / (1 + np.exp(-np.array(found, float))))

    scored = judged.withColumn("block_score", block_score("host", "path"))
    by_model = F.when(F.col("block_score") > 0.5, "block").otherwise("allow")
    return scored.withColumn("verdict", F.coalesce(by_rule, by_model))
