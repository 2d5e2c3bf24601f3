"""A text-quality classifier learned from positive and unlabelled documents.

Documents labelled good are positives; documents without a label stand for web
text of unknown quality.  Labels of bad text are not read.  The share of good
text among the unlabelled (the class prior) is estimated from the scores that
both sets get.  The classifier minimizes the non-negative unbiased risk: with
the prior, the loss on positives and on unlabelled text gives an unbiased
estimate of the loss on bad text, which is held at zero where the estimate
would fall below it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldtrace.llm.quality_rules import measure_block
from coldtrace.llm.textarrays import TextBlock, byte_class, text_blocks

# Rows used for fitting, of good and of unlabelled ones each, chosen by key hash.  Every row is scored.
FIT_ROWS = 20_000
THRESHOLD = 0.7
_GOOD, _UNLABELLED = 1, -1
_STEPS, _RATE, _DECAY = 600, 0.05, 1e-4
_CLASSES = np.stack(
    [
        byte_class((0x41, 0x5A)),
        byte_class((0x30, 0x39)),
        byte_class((0x2C, 0x2C), (0x2E, 0x2E)),
        byte_class((0x21, 0x21), (0x3F, 0x3F)),
        byte_class((0x23, 0x2A), (0x3C, 0x3E), (0x5E, 0x60), (0x7C, 0x7C), (0x7E, 0x7E)),
        byte_class((0x7C, 0x7C)),
        byte_class((0x80, 0xFF)),
        byte_class((0x00, 0x08), (0x0E, 0x1F), (0x7F, 0x7F)),
    ]
)


def _features(block: TextBlock) -> np.ndarray:
    words, chars, symbols, lines, repeated_lines, repeated_words = (np.asarray(m, float) for m in measure_block(block))
    n_words, size = np.maximum(words, 1), np.maximum(np.diff(block.offsets), 1)
    shares = [block.count(table[block.data]) / size for table in _CLASSES]
    own = [np.log1p(words), chars / n_words, symbols / n_words, lines / n_words, repeated_lines / np.maximum(lines, 1), repeated_words / n_words]
    plain = np.stack([*own, *shares], 1)
    return np.hstack((plain, np.sqrt(plain)))


def _all_features(texts: pa.Array) -> np.ndarray:
    parts = [_features(block) for block in text_blocks(texts)]
    return np.concatenate(parts) if parts else np.zeros((0, 2 * (6 + len(_CLASSES))))


@dataclass(frozen=True)
class QualityModel:
    """A logistic model over scaled text measurements."""

    center: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float

    def _scaled(self, features: np.ndarray) -> np.ndarray:
        return np.clip((features - self.center) / self.scale, -8, 8)

    def probability(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self._scaled(features) @ self.weights + self.bias, -30, 30)))

    def score(self, text: Column) -> Column:
        """The chance that the text is of good quality, from 0 to 1; nulls are scored as empty texts."""
        return F.arrow_udf(lambda texts: pa.array(self.probability(_all_features(texts)), pa.float64()), "double")(text)


def fit_positive_unlabelled(positive: np.ndarray, unlabelled: np.ndarray, prior: float) -> QualityModel:
    """Minimize the non-negative risk ``prior * loss(P, 1) + max(0, loss(U, 0) - prior * loss(P, 0))``."""
    center, spread = unlabelled.mean(0), unlabelled.std(0)
    model = QualityModel(center, np.where(spread < 1e-9, 1, spread), np.zeros(positive.shape[1]), 0.0)
    p, u = (np.hstack((model._scaled(x), np.ones((len(x), 1)))) for x in (positive, unlabelled))
    weights, first, second = np.zeros(p.shape[1]), np.zeros(p.shape[1]), np.zeros(p.shape[1])
    weights[-1] = np.log(prior / (1 - prior))
    for step in range(1, _STEPS + 1):
        at_p, at_u = (1 / (1 + np.exp(-np.clip(x @ weights, -30, 30))) for x in (p, u))
        as_good = prior * p.T @ (at_p - 1) / len(p)
        as_bad = u.T @ at_u / len(u) - prior * p.T @ at_p / len(p)
        bad_risk = -np.log1p(-at_u + 1e-12).mean() + prior * np.log1p(-at_p + 1e-12).mean()
        # below zero the estimate has overfitted: step back on that part only
        slope = (as_good + as_bad if bad_risk >= 0 else -as_bad) + _DECAY * weights
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        weights = weights - _RATE * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return QualityModel(model.center, model.scale, weights[:-1], float(weights[-1]))


def class_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """The estimated share of good rows among the unlabelled.

    A model that tells the two sets apart ranks good rows alike in both, so the
    share of unlabelled rows above a score is at least the prior times that of
    positives.  The bound is tightest where hardly any bad row scores as high;
    the margin keeps the choice from scores that few rows reach.  Every row is
    scored by a model fitted on the other half.
    """
    of_p, of_u = np.zeros(len(positive)), np.zeros(len(unlabelled))
    for half in (0, 1):
        p, u = np.arange(len(positive)) % 2 == half, np.arange(len(unlabelled)) % 2 == half
        # with the positives' exact share among all rows, the risk is the ordinary logistic loss
        model = fit_positive_unlabelled(positive[~p], np.concatenate((positive[~p], unlabelled[~u])), (~p).sum() / ((~p).sum() + (~u).sum()))
        of_p[p], of_u[u] = model.probability(positive[p]), model.probability(unlabelled[u])
    cuts = np.sort(of_p)
    above_p, above_u = (1 - np.searchsorted(np.sort(x), cuts) / len(x) for x in (of_p, of_u))
    margin = sum(np.sqrt(np.log(40) / (2 * len(x))) for x in (of_p, of_u))
    best = np.argmin((above_u + margin) / above_p)
    return float(np.clip(above_u[best] / above_p[best], 1e-3, 1 - 1e-3))


def held_out(key: Column) -> Column:
    """Rows that are never learned from: a quarter of the keys, by checksum; a null key is not held out."""
    return F.coalesce(F.crc32(key.cast("string")) % 4 == 2, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", fit_rows: int = FIT_ROWS) -> QualityModel:
    """Fit on about ``fit_rows`` good and as many unlabelled documents that aren't held out.

    Where at most one document has no label, the labelled ones count as unlabelled.  Fewer than
    two good documents to learn from raise ValueError, as every verdict would be a
    guess; only where there are no documents at all is a model returned, which
    scores any text 0.5.
    """
    labelled = labels.where(F.col(label).isNotNull()).groupBy(F.col(key).alias("_key")).agg(F.max(label).cast("int").alias("_label"))
    keys = docs.select(F.col(key).alias("_key")).where(F.col("_key").isNotNull() & ~held_out(F.col("_key"))).distinct()
    known = keys.join(labelled, "_key", "left").fillna(_UNLABELLED, "_label")
    sizes = {r["_label"]: r["count"] for r in known.groupBy("_label").count().collect()}
    if sizes and sizes.get(_GOOD, 0) < 2:
        raise ValueError(f"{sizes.get(_GOOD, 0)} of the documents to learn from are labelled good; two or more are needed")
    if not sizes:
        width = 2 * (6 + len(_CLASSES))
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(width), 0.0)
    if sizes.get(_UNLABELLED, 0) < 2:
        sizes.pop(_UNLABELLED, None)
    if _UNLABELLED in sizes:
        shares = {kind: fit_rows / sizes[kind] for kind in (_GOOD, _UNLABELLED)}
    else:
        shares = dict.fromkeys(sizes, fit_rows / sum(sizes.values()))
    place = F.pmod(F.xxhash64("_key"), F.lit(1 << 30)) / (1 << 30)
    chosen = known.where(F.coalesce(*[F.when(F.col("_label") == kind, place < share) for kind, share in shares.items()], F.lit(False)))
    texts = docs.join(F.broadcast(chosen), F.col(key) == F.col("_key")).select("_label", F.col(text).alias("_text"))
    read = F.arrow_udf(lambda t: pa.array(list(_all_features(t)), pa.list_(pa.float64())), "array<double>")
    rows = texts.select("_label", read(F.col("_text")).alias("f")).toArrow()
    features = np.array(rows.column("f").to_pylist(), float).reshape(len(rows), 2 * (6 + len(_CLASSES)))
    kinds = rows.column("_label").to_numpy()
    positive, unlabelled = features[kinds == _GOOD], features[kinds == _UNLABELLED] if _UNLABELLED in sizes else features
    return fit_positive_unlabelled(positive, unlabelled, class_prior(positive, unlabelled))
