"""Quality classification by hierarchical empirical Bayes.

Each document's own evidence comes from a logistic classifier over a few measures of
its whole text. Sites say what to expect beforehand: a grouping such as a host, then
a finer one such as a path within it. A site's share of good documents is estimated
from all its documents, labelled ones by their label and others by the classifier,
and is shrunk toward the next coarser level. How strongly follows from how much the
sites of that level differ, so a site with few documents says little. A document
doesn't count toward its own expectation.

The classifier learns from at most ``SAMPLE`` labelled documents, the first by a hash
of doc_id; everything else covers all documents. Without labels every document has
quality 0.5. A null text counts as empty; null site columns form a site of their own.

Whether a document is toxic is judged apart from its quality, as well-written texts can
insult. The evidence comes from its words (see ``toxicity``) and is combined with the
sites' shares of toxic documents in the same way. Without toxic labels none is toxic.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm.logistic import train_logistic
from hearth.llm.staging import staged
from hearth.llm.toxicity import toxic_evidence, train_toxic_parts
from hearth.llm.words import hash_spans, lower_ascii, text_bytes, text_slices, word_bounds

SAMPLE = 20_000
MEASURES = ["symbols", "digits", "capitals", "spaces", "fresh_words", "echoed_words", "length", "lines"]
LEAST_QUALITY = 0.5
LEAST_TOXICITY = 0.5


def _byte_kinds() -> np.ndarray:
    """0: other, 1: symbol, 2: digit, 3: capital, 4: white space, 5: line end."""
    kinds = np.zeros(256, np.uint8)
    kinds[[ord(x) for x in "#$%&*+/<=>@[\\]^_`{|}~"]] = 1
    kinds[48:58], kinds[65:91], kinds[[9, 11, 12, 13, 32]], kinds[10] = 2, 3, 4, 5
    return kinds


_KINDS = _byte_kinds()


def text_measures(texts: pa.Array) -> np.ndarray:
    """One row of ``MEASURES`` for each text."""
    data, offsets = text_bytes(texts)
    n = offsets.size - 1
    counts = np.bincount(np.repeat(np.arange(n) * 6, np.diff(offsets)) + _KINDS[data], minlength=6 * n).reshape(n, 6)
    size = np.maximum(1, np.diff(offsets))
    starts, ends = word_bounds(data, offsets)
    words, bounds = hash_spans(lower_ascii(data), starts, ends), np.searchsorted(starts, offsets)
    per_text = np.diff(bounds)
    fresh = np.array([np.unique(words[a:b]).size for a, b in zip(bounds[:-1], bounds[1:])])
    echo = np.zeros(words.size + 1, np.int64)
    np.cumsum(np.append(False, words[1:] == words[:-1])[: words.size], out=echo[1:])
    some = np.maximum(1, per_text)
    return np.column_stack(
        [
            np.sqrt(counts[:, 1] / size),
            np.sqrt(counts[:, 2] / size),
            np.sqrt(counts[:, 3] / size),
            counts[:, 4] / size,
            # Long texts repeat more words, by about the square root of their length.
            fresh / some**0.75,
            np.sqrt((echo[bounds[1:]] - echo[bounds[:-1]]) / some),
            np.log1p(per_text),
            np.sqrt(counts[:, 5] / some),
        ]
    )


def _odds(share: Column) -> Column:
    kept = F.greatest(F.least(share, F.lit(1 - 1e-6)), F.lit(1e-6))
    return F.ln(kept / (1 - kept))


def _chance(odds: Column) -> Column:
    return 1 / (1 + F.exp(-F.greatest(F.least(odds, F.lit(30.0)), F.lit(-30.0))))


def is_kept() -> Column:
    """Whether a row of ``classify_quality`` is good enough and not toxic."""
    return (F.col("quality") >= LEAST_QUALITY) & (F.col("toxicity") < LEAST_TOXICITY)


def classify_quality(
    docs: DataFrame, labels: DataFrame, sites: Sequence[str] = ("source", "lang"), sample: int = SAMPLE
) -> DataFrame:
    """The quality and the toxicity of every document, from 0 to 1.

    ``docs`` has doc_id, text and the site columns, coarsest first; ``labels`` has
    doc_id, quality (1 good, 0 not) and, if known, toxic (1 toxic, 0 not). Returns
    doc_id, evidence (the classifier's log odds), expected (the share of good documents
    at its site), quality, and toxic_evidence, toxic_expected, toxicity likewise.
    """
    toxic = F.col("toxic") if "toxic" in labels.columns else F.lit(None)
    truth = labels.groupBy("doc_id").agg(
        F.max("quality").cast("double").alias("good"), F.max(toxic.cast("double")).alias("toxic")
    )
    insults = train_toxic_parts(docs, truth, sample)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            for left, right in text_slices(texts):
                own = texts.slice(left, right - left)
                rows = np.column_stack([text_measures(own), toxic_evidence(own, insults)])
                kept = [batch.column(i).slice(left, right - left) for i in range(1, batch.num_columns)]
                yield pa.RecordBatch.from_arrays([*kept, *map(pa.array, rows.T)], names)

    levels = [f"site_{i}" for i in range(len(sites))]
    known = [F.col("doc_id"), *[F.col(c).alias(n) for c, n in zip(sites, levels)]]
    kinds = docs.select(*known).schema
    names = [*kinds.names, *MEASURES, "toxic_evidence"]
    schema = ", ".join([f"{x.name} {x.dataType.simpleString()}" for x in kinds] + [f"{m} double" for m in names[len(kinds) :]])
    measures = staged(docs.select("text", *known).mapInArrow(measured, schema), "quality-measures")

    judged = measures.join(truth, "doc_id", "left")
    first = judged.where("good IS NOT NULL").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    rows = np.array([tuple(x) for x in first.select(*MEASURES, "good").collect()], float).reshape(-1, len(MEASURES) + 1)
    weights = train_logistic(rows[:, :-1], rows[:, -1]) if len(rows) else np.zeros(len(MEASURES) + 1)
    base = float(np.clip(rows[:, -1].mean(), 1e-6, 1 - 1e-6)) if len(rows) else 0.5

    evidence = sum((F.col(m) * float(w) for m, w in zip(MEASURES, weights)), F.lit(float(weights[-1])))
    scored = staged(
        judged.select("doc_id", *levels, "good", "toxic", evidence.alias("evidence"), "toxic_evidence")
        .withColumn("share", F.coalesce("good", _chance(F.col("evidence"))))
        .withColumn("toxic_share", F.coalesce("toxic", _chance(F.col("toxic_evidence")))),
        "quality-evidence",
    )

    everywhere = scored.agg(F.avg("share").alias("share"), F.avg("toxic_share").alias("toxic_share")).first()
    expected = {
        share: F.lit(float(known if everywhere[share] is None else everywhere[share]))
        for share, known in (("share", base), ("toxic_share", insults.share))
    }
    result = scored
    for depth in range(1, len(levels) + 1):
        own = levels[:depth]
        site = scored.groupBy(*[F.col(c).alias(f"of_{c}") for c in own]).agg(
            *[F.sum(share).alias(f"held_{share}") for share in expected], F.count("*").alias("size")
        )
        here = {}
        for share, coarser in expected.items():
            strength = prior_strength(site.select(F.col(f"held_{share}").alias("held"), "size"))
            held = F.col(f"held_{share}") - F.col(share)
            here[f"{share}_{depth}"] = (held + strength * coarser) / (F.col("size") - 1 + strength)
        same = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in own]
        result = result.join(site, same).withColumns(here).drop("size", *[f"held_{x}" for x in expected], *[f"of_{c}" for c in own])
        expected = {share: F.col(f"{share}_{depth}") for share in expected}
    good_odds = F.col("evidence") - _odds(F.lit(base)) + _odds(expected["share"])
    toxic_odds = F.col("toxic_evidence") - _odds(F.lit(insults.share)) + _odds(expected["toxic_share"])
    return result.select(
        "doc_id",
        "evidence", expected["share"].alias("expected"), (1 / (1 + F.exp(-good_odds))).alias("quality"),
        "toxic_evidence", expected["toxic_share"].alias("toxic_expected"), (1 / (1 + F.exp(-toxic_odds))).alias("toxicity"),
    )


def prior_strength(site: DataFrame) -> float:
    """How many documents the coarser level's share counts for, by the method of moments.

    ``site`` has held (the sum of its documents' shares) and size. The less the
    sites differ beyond chance, the more the coarser level counts.
    """
    total = site.agg(
        F.sum("size").alias("n"), F.sum("held").alias("held"), F.count("*").alias("sites"),
        F.sum(F.pow("held", F.lit(2)) / F.col("size")).alias("squares"), F.sum(F.pow("size", F.lit(2))).alias("sizes"),
    ).first()
    if not total.n or total.sites < 2:
        return 10.0
    share = total.held / total.n
    chance = max(share * (1 - share), 1e-9)
    between = total.squares - total.n * share**2 - (total.sites - 1) * chance
    variance = between / (total.n - total.sizes / total.n)
    return float(np.clip(chance / max(variance, 1e-12) - 1, 1.0, 1e4))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quality and toxicity of all documents; a source is a host, its languages are the paths."""
    found = classify_quality(
        spark.read.parquet(f"{source_dir}/documents.parquet"), spark.read.parquet(f"{source_dir}/labels.parquet")
    )
    return found.withColumn("kept", is_kept())
