"""Language identification by fusing several pieces of evidence.

A document's language is the one with the highest posterior probability given its text, the
language that its markup declares, the suffix of its address, and what its host usually
publishes. Text likelihoods come from byte trigrams. The host's prior is smoothed towards that of
its parent domain, and that towards the whole corpus, from sums of text-based probabilities per
host.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cirrus.llm.batches import append_columns, set_aside, settle
from cirrus.llm.hashing import text_buffers

#: Size of the trigram table, and neighbouring trigrams that count as one independent observation.
TRIGRAMS, OVERLAP = 1 << 16, 6.0
#: How often a declared language and an address suffix are right.
DECLARED_RIGHT, SUFFIX_RIGHT = 0.95, 0.8
#: Log-likelihood against random letters below which a text is of no language.
UNLIKELY = -3.0
#: Documents that a prior of the level above weighs as much as.
SMOOTHING = 20.0

_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32
_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of trigrams, one row for each language."""

    languages: list[str]
    table: np.ndarray


def _trigrams(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Table places of all trigrams of a byte array, and which of them have a letter in the middle."""
    low = _LOWER[data]
    places = (low[:-2] * np.uint32(0x9E3779B1) ^ low[1:-1] * np.uint32(0x85EBCA77) ^ low[2:] * np.uint32(0xC2B2AE3D))
    return (places >> np.uint32(16)).astype(np.int64), _LETTER[data[1:-1]]


def fit_language_model(labelled: DataFrame, text: str = "text", language: str = "lang",
                       rows_per_language: int = 400) -> LanguageModel:
    """Fit trigram probabilities on about ``rows_per_language`` labelled texts of each language.

    The sample is bounded by that parameter and chosen by a hash of the whole row, so it is the same on
    every run, and copies of one text under many keys are not drawn together. Languages are all values of ``language`` but null.
    """
    sizes = labelled.where(F.col(language).isNotNull()).groupBy(language).count().collect()
    languages = sorted(r[0] for r in sizes)
    if not languages:
        return LanguageModel(["und"], np.zeros((1, TRIGRAMS), np.float32))
    share = F.create_map(*[F.lit(x) for r in sizes for x in (r[0], min(1.0, rows_per_language / r["count"]))])
    luck = F.pmod(F.xxhash64(*labelled.columns), F.lit(1_000_003)) / 1_000_003
    sample = labelled.where(luck < share[F.col(language)]).select(F.col(language).alias("l"), F.col(text).alias("t"))
    counts = np.full((len(languages), TRIGRAMS), 0.1)
    for r in sample.collect():
        data = np.frombuffer((r.t or "").encode(), np.uint8)
        if len(data) >= 3:
            places, letters = _trigrams(data)
            counts[languages.index(r.l)] += np.bincount(places[letters], minlength=TRIGRAMS)
    return LanguageModel(languages, np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32))


def _text_evidence(df: DataFrame, model: LanguageModel, text: str) -> DataFrame:
    """``df`` with ``evidence``: per language how much likelier the text is than by chance; null without letters."""
    shared = df.sparkSession.sparkContext.broadcast(model.table + np.float32(np.log(TRIGRAMS)))

    def build():
        table = shared.value

        def score(texts: pa.Array) -> list:
            data, offsets = text_buffers(texts)
            data, offsets = data[offsets[0]:offsets[-1]], offsets - offsets[0]
            sums = np.zeros((len(texts), len(table)))
            letters = np.flatnonzero(_LETTER[data])
            if len(data) >= 3:
                places, use = _trigrams(data)
                inside = np.clip(offsets[1:-1, None] - [1, 2], 0, len(places) - 1).ravel()
                use[inside[(offsets[1:-1] > 0).repeat(2)]] = False  # trigrams that span two texts
                at = np.flatnonzero(use)
                bounds = np.searchsorted(at, offsets)
                seen = np.diff(bounds)
                full = np.flatnonzero(seen)
                for i, row in enumerate(table):
                    if len(full):
                        sums[full, i] = np.add.reduceat(row[places[at]], bounds[:-1][full], dtype=np.float64)
            flat = pa.array((sums / OVERLAP).ravel())
            wide = pa.array(np.arange(len(texts) + 1) * len(table), pa.int32(),
                            mask=np.append(np.diff(np.searchsorted(letters, offsets)) == 0, False))
            return [pa.ListArray.from_arrays(wide, flat)]
        return score

    return append_columns(df, [text], "evidence array<double>", build)


def _posterior(logs: Column) -> Column:
    """Probabilities that are proportional to the exponentials of ``logs``."""
    weights = F.transform(logs, lambda x: F.exp(x - F.array_max(logs)))
    return F.transform(weights, lambda w: w / F.aggregate(weights, F.lit(0.0), lambda a, b: a + b))


def _vote(languages: list[str], named: Column, right: float) -> Column:
    """Log-likelihood for each language of a source that names one; zeros where it names none of them."""
    wrong = (1 - right) / max(1, len(languages) - 1)
    return F.array(*[F.when(named == x, float(np.log(right))).when(named.isin(*languages), float(np.log(wrong)))
                     .otherwise(0.0) for x in languages])


def _add(*arrays: Column) -> Column:
    total = arrays[0]
    for a in arrays[1:]:
        total = F.zip_with(total, a, lambda x, y: x + y)
    return total


def likeliest(shares: Column) -> Column:
    """The largest probability and its place in the array, the first of equal ones.

    Both come from one look at the array. Spark may compute it anew for each use, and exponentials can then differ in
    the last bit, so a value found in one copy need not occur in another.
    """
    best = F.array_max(F.transform(shares, lambda p, i: F.struct(p.alias("probability"), (-i).alias("before"))))
    return F.struct(best["probability"].alias("probability"), (-best["before"]).alias("place"))


def _host_priors(scored: DataFrame, languages: list[str]) -> DataFrame:
    """(host_key, prior): language shares of each host, smoothed by its domain and the corpus."""
    each = [F.sum(F.col("shares")[i]).alias(f"s{i}") for i in range(len(languages))]
    sums = settle(scored.where("evidence is not null").withColumn("shares", _posterior(F.col("evidence")))
                  .groupBy("host_key").agg(*each, F.count(F.lit(1)).alias("n")), "language-hosts")
    sums = sums.withColumn("domain", F.regexp_extract("host_key", r"([^.]+\.[^.]+)$", 0))
    names = [f"s{i}" for i in range(len(languages))]
    total = sums.agg(*[F.sum(c).alias(c) for c in names], F.sum("n").alias("n")).first()
    corpus = [((total[c] or 0.0) + 1) / ((total["n"] or 0) + len(languages)) for c in names]
    domains = sums.groupBy("domain").agg(F.sum("n").alias("m"), *[F.sum(c).alias(f"d{c}") for c in names])
    smoothed = [(F.col(c) + SMOOTHING * (F.col(f"d{c}") + SMOOTHING * p) / (F.col("m") + SMOOTHING))
                / (F.col("n") + SMOOTHING) for c, p in zip(names, corpus, strict=True)]
    return sums.join(domains, "domain").select("host_key", F.array(*[F.log(s) for s in smoothed]).alias("prior"))


def identify_language(df: DataFrame, model: LanguageModel, text: str = "text", declared: str | None = None,
                      host: str | None = None, address: str | None = None) -> DataFrame:
    """``df`` with ``language`` and its ``probability``.

    ``declared``, ``host`` and ``address`` name columns with the language that the markup
    declares (``de`` or ``de-AT``), the publishing host, and the address whose top-level domain or first
    path part may name a language; each may be missing or null. ``language`` is null, and the document
    to be rejected, if the text is null, empty or without letters, or if it is far likelier to be
    random letters than text of any language. Repeated rows are judged alike. Columns of ``df`` with the new names are replaced.
    """
    languages = model.languages
    given, names = set_aside(df)
    text, declared, host, address = (c and names[c] for c in (text, declared, host, address))
    key = F.coalesce(F.lower(F.col(host)), F.lit("")) if host else F.lit("")
    rows = given.withColumn("host_key", key)
    scored = _text_evidence(rows.select(F.col(text).alias("text"), "host_key"), model, "text")
    logs = [F.col("evidence"), F.col("prior")]
    if declared:
        logs.append(_vote(languages, F.lower(F.split(F.col(declared), "[-_]")[0]), DECLARED_RIGHT))
    if address:
        for part in (r"^[a-z+]+://[^/?#]*\.([a-z]{2})(?:[:/?#]|$)", r"^[a-z+]+://[^/?#]*/([a-z]{2})(?:[-_/?#]|$)"):
            logs.append(_vote(languages, F.regexp_extract(F.lower(F.col(address)), part, 1), SUFFIX_RIGHT))
    priors = settle(_host_priors(scored, languages), "language-priors")
    judged = (_text_evidence(rows, model, text).join(priors, "host_key", "left")
              .withColumn("prior", _posterior(_add(*logs))))
    best = likeliest(F.col("prior"))
    known = F.array_max("evidence") >= UNLIKELY
    every = F.array(*[F.lit(x) for x in languages])
    return judged.select(
        *[F.col(n).alias(c) for c, n in names.items() if c.lower() not in ("language", "probability")],
        F.when(known, every[best["place"]]).alias("language"),
        F.when(known, best["probability"]).alias("probability"))
