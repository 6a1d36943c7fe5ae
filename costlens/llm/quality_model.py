"""Quality classifier without hand labels.

Several rough labellers vote good, bad or nothing on every document.
Expectation-maximisation over the votes of the whole corpus estimates how far
each labeller can be trusted; the resulting labels train a linear scorer on
hashed character trigrams, which then judges every document, also those on which the
labellers are silent.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import islice
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.llm.common import stored
from costlens.llm.quality_rules import STOP_WORDS

#: Documents that the scorer is fitted on, at most about as many; hashed trigrams fill two to this power slots.
TRAINING_DOCS, FEATURE_BITS = 8_000, 10

_STOP = frozenset(STOP_WORDS)
#: Per labeller, a share that it measures: good up to the first bound (if any), bad from the second, silent otherwise.
LABELLERS = {
    "few_stop_words": (0.92, 0.97),
    "symbols": (None, 0.1),
    "shouting": (None, 0.5),
    "repeated_words": (None, 0.8),
    "stuttering": (None, 0.2),
    "repeated_lines": (None, 0.5),
}


def _shares(text: str, words: list[str], counts: Counter) -> list[float]:
    """What each labeller measures, in the order of ``LABELLERS``."""
    n = len(words)
    lines = [line for line in text.split("\n") if line.strip()]
    return [
        1 - sum(counts[w] for w in _STOP) / n,
        sum(map(text.count, "#*$%&|<>")) / n,
        sum(c for w, c in counts.items() if w.isupper() and len(w) > 1) / n,
        1 - len(counts) / n,
        sum(map(eq, words, islice(words, 1, None))) / n,
        1 - len(set(lines)) / max(len(lines), 1),
    ]


def votes(text: str | None) -> str:
    """One letter per labeller: ``g`` good, ``b`` bad, ``-`` silent. All are silent on texts under ten words."""
    words = (text or "").split()
    if len(words) < 10:
        return "-" * len(LABELLERS)
    shares = _shares(text, words, Counter(words))
    return "".join("b" if s >= bad else "g" if good is not None and s <= good else "-" for s, (good, bad) in zip(shares, LABELLERS.values()))


def features(text: str | None) -> np.ndarray:
    """Counts of hashed byte trigrams and, last, of words equal to the one before; damped and scaled.

    Texts of some lines have length one; shorter ones are shorter vectors, as they tell less.
    """
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8).astype(np.uint32)
    trigrams = data[:-2] << np.uint32(16) | data[1:-1] << np.uint32(8) | data[2:]
    slots = trigrams * np.uint32(2654435761) >> np.uint32(32 - FEATURE_BITS)
    words = (text or "").split()
    again = sum(map(eq, words, islice(words, 1, None)))
    damped = np.sqrt(np.append(np.bincount(slots, minlength=1 << FEATURE_BITS), again))
    return damped / max(np.linalg.norm(damped), 20.0)


def weigh_votes(patterns: pd.DataFrame, steps: int = 100) -> tuple[pd.Series, pd.DataFrame]:
    """Expectation-maximisation over vote patterns (``votes``, ``count``): chance of good per pattern, and each labeller's accuracy.

    Given the true class, labellers are taken as independent; how often each
    says good, bad or nothing is estimated for both classes, so a labeller that
    finds one kind of junk and is silent on the rest is weighed fairly. The
    first guess calls a document bad when any labeller does.
    """
    letters = np.array([list(v) for v in patterns["votes"]]).reshape(len(patterns), len(LABELLERS))
    said = np.stack([letters == v for v in "gb-"], axis=2).astype(float)
    n = patterns["count"].to_numpy(float)
    chance = np.where((letters == "b").any(axis=1), 0.1, 0.9)
    for _ in range(steps):
        of_class = [n * chance, n * (1 - chance)]
        # One imagined document per answer keeps every estimate above zero.
        shares = [(np.einsum("p,plv->lv", c, said) + 1) / (c.sum() + 3) for c in of_class]
        log_good, log_bad = (np.einsum("plv,lv->p", said, np.log(s)) + np.log((c.sum() + 1) / (n.sum() + 2)) for s, c in zip(shares, of_class))
        chance = 1 / (1 + np.exp(np.clip(log_bad - log_good, -500, 500)))
    right = lambda share, answer: share[:, answer] / (share[:, 0] + share[:, 1])
    accuracy = pd.DataFrame({"on_good": right(shares[0], 0), "on_bad": right(shares[1], 1), "speaks_on_bad": 1 - shares[1][:, 2]}, index=list(LABELLERS))
    return pd.Series(chance, index=patterns["votes"]), accuracy


def _fit(docs: DataFrame, key: str, text: str, chances: pd.Series, counts: pd.Series, training_docs: int) -> tuple[np.ndarray, float]:
    """Weights and intercept of the scorer, fitted on documents on which some labeller speaks.

    Good and bad documents are drawn apart, each up to half of ``training_docs``
    or what the other class leaves, and weigh the same in total. So rare junk
    is learned from as well as common junk, however large the corpus.
    """
    spoken = {v: float(c) for v, c in chances.items() if set(v) != {"-"} and c != 0.5}
    classes = {c > 0.5 for c in spoken.values()}
    if len(classes) < 2:
        return np.zeros((1 << FEATURE_BITS) + 1), -1.0 if classes == {False} else 1.0
    total = lambda good, value: float(sum(counts[v] * value(c) for v, c in spoken.items() if (c > 0.5) == good))
    sizes = {good: total(good, lambda c: 1) for good in classes}
    shares = {good: min(1.0, max(training_docs / 2, training_docs - sizes[not good]) / sizes[good]) for good in classes}
    certain = {good: shares[good] * total(good, lambda c: abs(2 * c - 1)) for good in classes}

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                rows = []
                for t, draw in zip(*(column.slice(start, 500).to_pylist() for column in batch.columns)):
                    chance = spoken.get(votes(t))
                    if chance is not None and draw < shares[chance > 0.5]:
                        rows.append((features(t).astype("f4"), float(chance > 0.5), abs(2 * chance - 1) / certain[chance > 0.5]))
                slots, labels, weights = zip(*rows) if rows else ((), (), ())
                yield pa.RecordBatch.from_arrays([pa.array(slots, pa.list_(pa.float32())), pa.array(labels, pa.float64()), pa.array(weights, pa.float64())], ["slots", "label", "weight"])

    draw = F.shiftrightunsigned(F.xxhash64(key, text), 11) / float(1 << 53)
    drawn = docs.select(text, draw.alias("draw")).filter(F.col("draw") < max(shares.values()))
    sample = stored(drawn.mapInArrow(featured, "slots array<float>, label double, weight double"), "quality-sample")
    fit = LogisticRegression(weightCol="weight", fitIntercept=False, maxIter=30, regParam=0.001, standardization=False).fit
    model = fit(sample.withColumn("features", array_to_vector("slots")))
    return model.coefficients.toArray(), 0.0


def judge_quality(docs: DataFrame, key: str = "doc_id", text: str = "text", training_docs: int = TRAINING_DOCS) -> DataFrame:
    """One row per document: ``key``, ``score`` (chance that it is good, were good and bad equally common) and ``kept`` (one half or more).

    Null and empty texts get no votes and the scorer's verdict on no words;
    repeated rows are judged alike; an empty table gives an empty result; other
    columns are ignored. Votes are counted over all documents; only the fit of
    the scorer uses about ``training_docs`` of them.
    """

    def voting(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([votes(t.as_py()) for t in batch.column(0)], pa.string())], ["votes"])

    # One row per pattern of votes: at most three to the power of the number of labellers.
    patterns = docs.select(text).mapInArrow(voting, "votes string").groupBy("votes").count().toPandas()
    weights, intercept = np.zeros((1 << FEATURE_BITS) + 1), 1.0
    if len(patterns):
        chances, _ = weigh_votes(patterns)
        weights, intercept = _fit(docs, key, text, chances, patterns.set_index("votes")["count"], training_docs)

    def scoring(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.array([1 / (1 + np.exp(-(features(t.as_py()) @ weights + intercept))) for t in batch.column(1)], float)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores), pa.array(scores >= 0.5)], [key, "score", "kept"])

    kind = docs.select(key).dtypes[0][1]
    return docs.select(key, text).mapInArrow(scoring, f"`{key}` {kind}, score double, kept boolean")
