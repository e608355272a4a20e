"""Evidence that a text is toxic, from the words it uses.

Insults are inflected and compounded, so words count as a whole and by their beginnings
of ``BEGINNINGS`` bytes; both are called parts here. Upper and lower case are alike, and
everything that is not a letter separates words.

The parts that more toxic texts have than chance explains are candidates. From them a
logistic classifier takes those that explain what it still gets wrong, a few at a time,
so that the rarer insults of one language aren't crowded out by the many forms of
another's. It learns from about ``sample`` labelled documents, chosen by a hash of doc_id.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.llm.logistic import train_logistic
from hearth.llm.words import hash_spans, text_bytes, text_slices, word_bounds

BEGINNINGS = range(4, 9)
CANDIDATES = 1000
#: Standard deviations above chance that make a part a candidate, and that let it in.
LEAST_CANDIDATE, LEAST_CHOSEN = 3.0, 4.5
ROUNDS, PER_ROUND = 24, 8


class ToxicParts(NamedTuple):
    """A trained classifier: part hashes in ascending order, their weights, a constant, the toxic share."""

    parts: np.ndarray
    weights: np.ndarray
    constant: float
    share: float


def _letters_only(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with a space for each byte of what isn't a letter."""
    clean = np.where((data >= 128) | ((data - np.uint8(97)) < 26), data, np.uint8(32))
    # Signs such as the inverted exclamation mark, then dashes and quotation marks.
    for lead, size in (
        (np.flatnonzero(data == 0xC2), 2),
        (np.flatnonzero((data[:-1] == 0xE2) & (data[1:] == 0x80)), 3),
    ):
        for i in range(size):
            clean[lead + i] = 32
    return clean


def word_parts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash of every part, the text it is from, and each text's number of words."""
    data, offsets = text_bytes(pc.utf8_lower(texts))
    data = _letters_only(data)
    starts, ends = word_bounds(data, offsets)
    of = np.searchsorted(offsets, starts, "right") - 1
    parts, texts_of = [hash_spans(data, starts, ends)], [of]
    for size in BEGINNINGS:
        longer = ends - starts > size
        parts.append(hash_spans(data, starts[longer], starts[longer] + size))
        texts_of.append(of[longer])
    return np.concatenate(parts), np.concatenate(texts_of), np.bincount(of, minlength=len(texts))


def part_rates(texts: pa.Array, known: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, place in ``known`` and square root of the share of words, for each known part of a text."""
    parts, of, words = word_parts(texts)
    place = np.searchsorted(known, parts)
    found = np.append(known, np.uint64(0))[place] == parts
    found &= place < known.size
    pairs, counts = np.unique(of[found] * max(1, known.size) + place[found], return_counts=True)
    of, place = np.divmod(pairs, max(1, known.size))
    return of, place, np.sqrt(counts / words[of])


def toxic_evidence(texts: pa.Array, model: ToxicParts) -> np.ndarray:
    """Each text's log odds of being toxic."""
    of, place, rates = part_rates(texts, model.parts)
    return np.bincount(of, weights=rates * model.weights[place], minlength=len(texts)) + model.constant


def choose_parts(
    of: np.ndarray, place: np.ndarray, rates: np.ndarray, parts: int, toxic: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The parts that tell toxic texts, and the classifier's weights for them and a constant.

    ``rates`` belong to text ``of`` and part ``place``, in ascending order of the parts; all
    others are 0 and aren't held.
    """
    n = toxic.size
    bounds = np.searchsorted(place, np.arange(parts + 1))

    def total(values: np.ndarray) -> np.ndarray:
        return np.bincount(place, weights=values, minlength=parts)

    def column(part: int) -> np.ndarray:
        out = np.zeros(n)
        own = slice(bounds[part], bounds[part + 1])
        out[of[own]] = rates[own]
        return out

    mean = total(rates) / n
    deviation = np.sqrt(np.maximum(total(rates**2) / n - mean**2, 0)) + 1e-9
    chosen, weights, chance = np.zeros(0, np.int64), np.zeros(1), np.full(n, toxic.mean())
    for _ in range(ROUNDS):
        doubt, missed = chance * (1 - chance), toxic - chance
        spread = total(rates**2 * doubt[of]) - 2 * mean * total(rates * doubt[of]) + mean**2 * doubt.sum()
        excess = (total(rates * missed[of]) - mean * missed.sum()) / np.sqrt(np.maximum(spread, 0) + 1e-9 * deviation**2)
        excess[chosen] = 0
        added: list[int] = []
        columns: list[np.ndarray] = []
        for i in np.argsort(-excess, kind="stable"):
            if excess[i] < LEAST_CHOSEN or len(added) == PER_ROUND:
                break
            # Forms of one word go together; one of them is enough at a time.
            scaled = (column(i) - mean[i]) / deviation[i]
            if all(abs(scaled @ other) < n / 2 for other in columns):
                added.append(i)
                columns.append(scaled)
        if not added:
            break
        chosen = np.append(chosen, added)
        used = np.column_stack([column(i) for i in chosen])
        weights = train_logistic(used, toxic)
        chance = 1 / (1 + np.exp(-np.clip(used @ weights[:-1] + weights[-1], -30, 30)))
    return chosen, weights


def train_toxic_parts(docs: DataFrame, labels: DataFrame, sample: int) -> ToxicParts:
    """Learn from (doc_id, text) and (doc_id, toxic), with toxic 1 or 0 and doc_id unique in ``labels``."""
    labels = labels.where("toxic IS NOT NULL").select("doc_id", "toxic")
    n = labels.count()
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(max(n, 1))) < sample)
    totals = chosen.agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")).first()
    share = float(totals.toxic / totals.n) if totals.n else 0.0
    share_kept = float(np.clip(share, 1e-6, 1 - 1e-6))
    unable = ToxicParts(np.zeros(0, np.uint64), np.zeros(0), float(np.log(share_kept / (1 - share_kept))), share_kept)
    if share in (0.0, 1.0):
        return unable
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", F.col("toxic").cast("double"))

    def sliced(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray]]:
        for batch in batches:
            for left, right in text_slices(batch.column("text")):
                own = batch.slice(left, right - left)
                yield own.column("text"), own.column("toxic").to_numpy(zero_copy_only=False)

    def occurring(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """In how many texts, and in how many toxic ones, each part occurs."""
        for own, toxic in sliced(batches):
            parts, of, _ = word_parts(own)
            names, which = np.unique(parts, return_inverse=True)
            which, of = np.divmod(np.unique(which * len(own) + of), len(own))
            held, bad = np.bincount(which, minlength=names.size), np.bincount(which, weights=toxic[of], minlength=names.size)
            yield pa.RecordBatch.from_arrays(
                [pa.array(names.view(np.int64)), pa.array(held.astype(np.int64)), pa.array(bad.astype(float))], ["part", "held", "bad"]
            )

    by_chance = F.col("held") * share
    spread = F.sqrt(F.greatest(by_chance * (1 - share) * (1 - F.col("held") / totals.n), F.lit(0.5)))
    candidates = (
        texts.mapInArrow(occurring, "part long, held long, bad double")
        .groupBy("part").agg(F.sum("held").alias("held"), F.sum("bad").alias("bad"))
        .select("part", ((F.col("bad") - by_chance - 0.5) / spread).alias("excess"))
        .where(F.col("excess") > LEAST_CANDIDATE)
        .orderBy(F.desc("excess"), "part").limit(CANDIDATES).collect()
    )
    known = np.sort(np.array([row.part for row in candidates], np.int64).view(np.uint64))

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for own, toxic in sliced(batches):
            of, place, rates = part_rates(own, known)
            values = toxic, of.astype(np.int32), place.astype(np.int32), rates.astype(np.float32)
            yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()]) for x in values], ["toxic", "of", "place", "rates"])

    found = texts.mapInArrow(described, "toxic binary, of binary, place binary, rates binary").collect()
    toxic = np.concatenate([np.zeros(0), *[np.frombuffer(row.toxic) for row in found]])
    if not known.size or not toxic.size:
        return unable
    starts = np.cumsum([0, *[len(row.toxic) // 8 for row in found]])
    of = np.concatenate([np.frombuffer(row.of, np.int32) + start for row, start in zip(found, starts)])
    place = np.concatenate([np.frombuffer(row.place, np.int32) for row in found])
    rates = np.concatenate([np.frombuffer(row.rates, np.float32) for row in found])
    order = np.argsort(place, kind="stable")
    columns, weights = choose_parts(of[order], place[order], rates[order], known.size, toxic)
    if not columns.size:
        return unable
    order = np.argsort(columns)
    return ToxicParts(known[columns[order]], weights[:-1][order], float(weights[-1]), share_kept)
