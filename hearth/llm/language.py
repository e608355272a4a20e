"""Language identification in two steps: the family first, then the language within it.

A text is described by the relative frequencies of its three-byte sequences, hashed
into ``FEATURES`` slots, with ASCII lower-cased and everything else that is not a
letter read as one space. Linear support vector machines tell each family from the
rest; within a family, one machine for each pair of languages casts votes.

The machines learn from at most ``SAMPLE`` labelled documents of each language, the
first by a hash of doc_id. Every document is then classified by its whole text.

A null text, or one without a letter, is ``und`` with score 0; so is every text when
nothing is labelled. A language that no family lists is a family of its own.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearth.llm.words import lower_ascii, text_bytes, text_slices

FEATURES = 1 << 13
SAMPLE = 600
_SCALE = 16.0

#: Languages that are easily confused with each other, by ISO 639-1 code.
FAMILIES = {
    "germanic": ["en", "de", "nl", "sv", "da", "no", "nb", "nn", "is", "af", "lb", "fy"],
    "romance": ["fr", "es", "it", "pt", "ro", "ca", "gl", "oc"],
    "slavic": ["ru", "uk", "be", "pl", "cs", "sk", "bg", "sr", "hr", "sl", "mk", "bs"],
}


def _letter_table() -> np.ndarray:
    table = np.full(256, 32, np.uint8)
    letters = np.r_[97:123, 128:256]
    table[letters] = letters
    return table


_LETTERS = _letter_table()


def slots(data: np.ndarray) -> np.ndarray:
    """The slot of the three bytes that start at each byte; the last two bytes start none."""
    clean = _LETTERS[lower_ascii(data)].astype(np.uint32)
    codes = clean[:-2] | clean[1:-1] << np.uint32(8) | clean[2:] << np.uint32(16)
    return (codes * np.uint32(0x9E3779B1)) >> np.uint32(32 - FEATURES.bit_length() + 1)


def _padded(text: bytes) -> np.ndarray:
    return np.frombuffer(b" " + text + b"  ", np.uint8)


def frequencies(text: str) -> np.ndarray:
    found = np.bincount(slots(_padded(text.encode())), minlength=FEATURES)
    return (found * (_SCALE / max(1, found.sum()))).astype(np.float32)


def train_machine(rows: np.ndarray, signs: np.ndarray, cost: float = 10.0, passes: int = 20) -> np.ndarray:
    """Weights of a linear support vector machine, the last one for a constant of 1.

    Dual coordinate descent with squared hinge loss; both sides weigh the same.
    """
    rows = np.hstack([rows, np.ones((len(rows), 1), np.float32)])
    side = np.where(signs > 0, (signs > 0).sum(), (signs < 0).sum())
    slack = side / (cost * len(rows))
    norms = (rows**2).sum(1) + slack
    alphas, weights = np.zeros(len(rows)), np.zeros(rows.shape[1], np.float32)
    order = np.random.default_rng(7)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            step = (signs[i] * (rows[i] @ weights) - 1 + slack[i] * alphas[i]) / norms[i]
            change = max(0.0, alphas[i] - step) - alphas[i]
            if change:
                alphas[i] += change
                weights += np.float32(change * signs[i]) * rows[i]
    return weights


def family_of(language: str) -> str:
    return next((name for name, members in FAMILIES.items() if language in members), f"only {language}")


def train_languages(labelled: DataFrame, sample: int = SAMPLE) -> tuple[list[str], dict[tuple[str, str], np.ndarray]]:
    """The languages of (doc_id, text, lang), and each machine's weights.

    A machine is named by its two sides: a family and "", or two languages.
    """
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL")
    first = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    # At most ``sample`` ids for each language.
    chosen = labelled.select("doc_id", "lang").withColumn("place", F.row_number().over(first)).where(F.col("place") <= sample)
    rows = labelled.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", "lang")), "doc_id")
    languages = sorted(row.lang for row in chosen.select("lang").distinct().collect())
    families = sorted({family_of(x) for x in languages})
    sides = [(name, "") for name in families if len(families) > 1]
    sides += [(a, b) for a, b in itertools.combinations(languages, 2) if family_of(a) == family_of(b)]
    if not sides:
        return languages, {}

    def machines(language: str) -> list[tuple[int, int]]:
        """Each machine that learns from this language, and on which side."""
        own = family_of(language)
        return [
            (i, 1 if language == a or own == a else -1)
            for i, (a, b) in enumerate(sides)
            if not b or language in (a, b)
        ]

    def described(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text, language in zip(batch["text"], batch["lang"]):
                used = machines(language)
                yield pd.DataFrame(
                    {"machine": [i for i, _ in used], "sign": [s for _, s in used], "row": [frequencies(text).tobytes()] * len(used)}
                )

    def trained(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["sign", "row"])
        rows = np.stack([np.frombuffer(x, np.float32) for x in group["row"]])
        weights = train_machine(rows, group["sign"].to_numpy())
        return pd.DataFrame({"machine": [group["machine"].iloc[0]], "weights": [weights.tobytes()]})

    found = (
        rows.mapInPandas(described, "machine int, sign int, row binary")
        .groupBy("machine")
        .applyInPandas(trained, "machine int, weights binary")
        .collect()
    )
    return languages, {sides[row.machine]: np.frombuffer(row.weights, np.float32) for row in found}


def classify(texts: pa.Array, languages: list[str], machines: dict[tuple[str, str], np.ndarray]):
    """Each text's language and a score from 0 to 1."""
    data, offsets = text_bytes(texts)
    # Two spaces behind each text keep its last bytes apart from the next text.
    spread = np.full(data.size + 3 * (offsets.size - 1), 32, np.uint8)
    starts = offsets[:-1] + 3 * np.arange(offsets.size - 1)
    which = np.repeat(np.arange(offsets.size - 1), np.diff(offsets))
    spread[np.arange(data.size) + 3 * which + 1] = data
    where = slots(np.append(spread, np.full(2, 32, np.uint8)))
    lengths = np.diff(np.append(starts, spread.size))
    margins = {
        sides: np.add.reduceat(weights[:-1][where], starts) * (_SCALE / lengths) + weights[-1]
        for sides, weights in machines.items()
    }
    families = sorted({family_of(x) for x in languages})
    scores = np.stack([margins.get((name, ""), np.zeros(starts.size)) for name in families])
    best, sure = scores.argmax(0), scores.max(0)
    found = np.full(starts.size, "und", object)
    for i, name in enumerate(families):
        members = [x for x in languages if family_of(x) == name]
        votes = np.zeros((len(members), starts.size))
        least = np.full((len(members), starts.size), np.inf)
        for a, b in itertools.combinations(range(len(members)), 2):
            margin = margins[members[a], members[b]]
            votes[a] += margin > 0
            votes[b] += margin <= 0
            least[a], least[b] = np.minimum(least[a], margin), np.minimum(least[b], -margin)
        # Equal votes go to the language with the better worst margin.
        winner = (votes + 0.5 / (1 + np.exp(-np.clip(least, -50, 50)))).argmax(0)
        here = best == i
        found[here] = np.array(members, object)[winner[here]]
        sure = np.where(here, np.minimum(sure, least[winner, np.arange(starts.size)]), sure)
    return found, 1 / (1 + np.exp(-2 * np.clip(sure, -50, 50)))


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def identify_languages(docs: DataFrame, labelled: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """The language of every whole text of (doc_id, text): doc_id, lang_pred, score."""
    languages, machines = train_languages(labelled, sample)

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            for left, right in text_slices(texts):
                own = texts.slice(left, right - left)
                found, score = classify(own, languages, machines) if languages else (None, None)
                known = np.array([bool(languages) and has_letter(text) for text in own.to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(left, right - left),
                        pa.array(np.where(known, found, "und"), pa.string()),
                        pa.array(np.where(known, score, 0.0).astype(float)),
                    ],
                    ["doc_id", "lang_pred", "score"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(predicted, f"doc_id {kind}, lang_pred string, score double")


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, by their ids, that no machine learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Languages of all documents, learned from the labels of four fifths of them."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    found = identify_languages(docs, docs.where(~F.coalesce(held_out(F.col("doc_id")), F.lit(True))))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
