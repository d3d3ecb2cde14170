"""Language identification in two steps: the language family, then the language within it.

Texts become frequencies of byte trigrams, counted over the whole text.  One-versus-one linear
support vector machines vote on the family first; within the winning family, machines trained on
that family's texts alone separate the close relatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"

# ISO 639-1 codes by language family; a code that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "nb", "nn", "is", "af", "fy", "lb", "yi"),
    "romance": ("es", "fr", "it", "pt", "ro", "ca", "gl", "oc"),
    "slavic": ("ru", "uk", "be", "pl", "cs", "sk", "bg", "sr", "hr", "bs", "sl", "mk"),
    "baltic": ("lt", "lv"),
    "uralic": ("fi", "et", "hu"),
    "indo-aryan": ("hi", "ur", "bn", "mr", "gu", "pa", "ne", "si"),
    "dravidian": ("ta", "te", "kn", "ml"),
    "turkic": ("tr", "az", "kk", "uz", "ky"),
    "semitic": ("ar", "he", "mt", "am"),
    "celtic": ("ga", "cy", "gd", "br"),
    "sinitic": ("zh",),
    "austronesian": ("id", "ms", "tl", "jv"),
}
_FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes}

_BUCKETS = 4096
_LETTER = regex.compile(r"\p{L}")
# ASCII letters in lower case, every other ASCII byte as a space, the rest as it is.
_FOLD = np.array([b if chr(b).islower() else 32 for b in range(128)] + [*range(128, 256)], "u1")
_FOLD[65:91] = np.arange(97, 123)
_WINDOW = 1 << 20  # bytes of one text counted at a time


def trigram_profile(text: str) -> np.ndarray:
    """Square roots of the hashed byte-trigram frequencies of the whole text (unit length)."""
    data = np.frombuffer(f" {text} ".encode("utf-8", "surrogatepass"), dtype=np.uint8)
    counts = np.zeros(_BUCKETS)
    for at in range(0, len(data) - 2, _WINDOW):
        b = _FOLD[data[at : at + _WINDOW + 2]].astype(np.uint32)
        gram = (b[:-2] << 16) | (b[1:-1] << 8) | b[2:]
        gram = gram[(b[1:-1] != 32) | (b[:-2] != 32)]
        hashed = (gram * np.uint32(2654435761)) >> np.uint32(20)
        counts += np.bincount(hashed, minlength=_BUCKETS)
    return np.sqrt(counts / max(counts.sum(), 1))


@dataclass
class Duels:
    """One-versus-one linear machines over a set of classes."""

    names: list[str]
    pairs: list[tuple[int, int]] = field(default_factory=list)
    weights: np.ndarray = field(default_factory=lambda: np.zeros((0, _BUCKETS + 1)))

    def decide(self, profile: np.ndarray) -> tuple[str, float]:
        """The class with the most victories, and how sure its closest duel is (0.5 to 1)."""
        if len(self.names) == 1:
            return self.names[0], 1.0
        margins = self.weights[:, :-1] @ profile + self.weights[:, -1]
        wins, least = np.zeros(len(self.names)), np.full(len(self.names), np.inf)
        for (a, b), margin in zip(self.pairs, margins, strict=True):
            winner = a if margin >= 0 else b
            wins[winner] += 1
            least[winner] = min(least[winner], abs(margin))
        best = int(np.lexsort((-least, -wins))[0])
        return self.names[best], float(1 / (1 + np.exp(-3 * min(least[best], 100))))


@dataclass
class LanguageModel:
    families: Duels
    within: dict[str, Duels]

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and score from 0 to 1; ``und`` with score 0 if there is no letter to judge."""
        if not text or not _LETTER.search(text) or not self.within:
            return UNKNOWN, 0.0
        profile = trigram_profile(text)
        family, sure = self.families.decide(profile)
        language, surer = self.within[family].decide(profile)
        return language, sure * surer


def _train_duels(names: list[str], labels: np.ndarray, profiles: np.ndarray) -> Duels:
    pairs = list(combinations(range(len(names)), 2))
    weights = [
        _train_machine(profiles[labels == names[a]], profiles[labels == names[b]])
        for a, b in pairs
    ]
    return Duels(names, pairs, np.array(weights).reshape(-1, _BUCKETS + 1))


def _train_machine(
    first: np.ndarray, second: np.ndarray, cost: float = 30.0, steps: int = 150
) -> np.ndarray:
    """Squared-hinge linear machine; both classes weigh the same however many texts they have."""
    x = np.concatenate([first, -second])
    x = np.concatenate(
        [x, np.repeat([1.0, -1.0], [len(first), len(second)])[:, None]], axis=1
    )
    share = np.repeat([0.5 / len(first), 0.5 / len(second)], [len(first), len(second)]) * cost
    w = ahead = np.zeros(x.shape[1])
    rate = 1 / (1 + 4 * cost)  # rows have length sqrt(2), so the gradient's slope is at most this
    for step in range(steps):
        lack = np.maximum(0, 1 - x @ ahead)
        new = ahead - rate * (ahead - 2 * (share * lack) @ x)
        ahead = new + step / (step + 3) * (new - w)
        w = new
    return w


def train(
    docs: DataFrame,
    may_learn: Column,
    text_col: str = "text",
    lang_col: str = "lang",
    id_col: str = "doc_id",
    rows_per_language: int = 500,
) -> LanguageModel:
    """Learn from labelled rows that satisfy ``may_learn``.

    The sample is bounded by about ``rows_per_language`` rows for each label, drawn by a hash of the
    id.  Null labels, null texts and texts without a letter are not learned from.  Without any
    labelled row the model answers ``und``.
    """
    known = docs.where(may_learn).select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")
    )
    known = known.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = dict(known.groupBy("lang").count().collect())  # a row per language
    if not counts:
        return LanguageModel(Duels([]), {})
    share = F.create_map(
        *[F.lit(x) for c, n in counts.items() for x in (c, int(1e6 * rows_per_language / n) + 1)]
    )
    drawn = known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share[F.col("lang")])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            profiles = [
                trigram_profile(t.as_py()).astype("<f4").tobytes() for t in batch.column(0)
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array(profiles, pa.binary())], names=["lang", "profile"]
            )

    rows = drawn.select("text", "lang").mapInArrow(describe, "lang string, profile binary")
    sample = sorted((r.lang, bytes(r.profile)) for r in rows.collect())
    labels = np.array([lang for lang, _ in sample], dtype=object)
    profiles = np.array([np.frombuffer(p, "<f4") for _, p in sample], dtype=float)
    members: dict[str, list[str]] = {}
    for lang in sorted(set(labels)):
        members.setdefault(_FAMILY_OF.get(lang, lang), []).append(lang)
    of_family = np.array([_FAMILY_OF.get(lang, lang) for lang in labels], dtype=object)
    return LanguageModel(
        _train_duels(sorted(members), of_family, profiles),
        {f: _train_duels(langs, labels, profiles) for f, langs in members.items()},
    )


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row, judged from the whole text alone.

    Columns of those names in the input are replaced.
    """

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        guesses = [model.predict(t.as_py()) for t in texts]
        names, scores = zip(*guesses, strict=True) if guesses else ((), ())
        columns = [pa.array(names, pa.string()), pa.array(scores, pa.float64())]
        return pa.StructArray.from_arrays(columns, names=["lang_pred", "score"])

    # Else a filter on the answer would have every text judged twice, each time by its own process.
    predict = predict.asNondeterministic()
    kept = [c for c in docs.columns if c.lower() not in ("lang_pred", "score", "_guess")]
    guessed = docs.withColumn("_guess", predict(F.col(text_col)))
    return guessed.select(*[F.col(f"`{c}`") for c in kept], "_guess.lang_pred", "_guess.score")
