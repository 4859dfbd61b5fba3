"""A text quality classifier learnt from preferences.

The model is Bradley and Terry's: each document has a hidden worth, and the
odds that it is preferred to another are the logistic function of the
difference.  Worth is linear in a few measures of the text, so it is fitted by
logistic loss on differences of measures between preferred and rejected
documents.  A quantile of the training documents' worth sets the threshold.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wareloom.llm.quality_rules import DECORATED_WORD, words_of
from wareloom.session import cut_lineage

N_MEASURES = 9


def _measures(df: DataFrame) -> DataFrame:
    """Add ``_x``, the measures of ``_text``; an empty text gets zeros but for
    the measures that say so."""
    df = df.withColumn("_words", words_of(F.col("_text"))).withColumn("_joined", F.array_join("_words", ""))
    n = F.greatest(F.size("_words"), F.lit(1)).cast("double")
    chars = F.greatest(F.char_length("_joined"), F.lit(1)).cast("double")
    left = lambda pattern: F.char_length(F.regexp_replace("_joined", pattern, ""))
    return df.withColumn(
        "_x",
        F.array(
            F.log1p(F.size("_words").cast("double")),
            F.log(F.greatest(F.size(F.array_distinct("_words")), F.lit(1)).cast("double")) / F.log1p(n),
            F.regexp_count("_text", F.lit(DECORATED_WORD)) / n,
            F.size(F.filter("_words", lambda w: F.char_length(w) == 1)) / n,
            (F.char_length("_joined") - left("[#*$%&|<>]+")) / chars,
            (F.char_length("_joined") - left("\\p{Lu}+")) / chars,
            (F.char_length("_joined") - left("[.!?…]+")) / n,
            (F.char_length("_joined") - left("\\p{Nd}+")) / chars,
            F.least(chars / n, F.lit(50.0)),
        ),
    ).drop("_words", "_joined")


@dataclass(frozen=True)
class QualityModel:
    """Worth is ``weights . measures``; ``threshold`` splits good from bad."""

    weights: tuple[float, ...]
    threshold: float

    def worth(self, measures: Column) -> Column:
        return sum((F.get(measures, F.lit(i)) * F.lit(w) for i, w in enumerate(self.weights)), F.lit(0.0))

    def score(self, measures: Column, at_threshold: float) -> Column:
        """A score in (0, 1) that rises with worth and is ``at_threshold`` at
        the threshold."""
        worth = self.worth(measures)
        shift = float(np.log(at_threshold / (1 - at_threshold)) - self.threshold)
        # kept off the ends so that exp() stays finite
        z = F.greatest(F.least(worth + F.lit(shift), F.lit(30.0)), F.lit(-30.0))
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def fit_pairs(better: np.ndarray, worse: np.ndarray, pairs: int = 20_000, ridge: float = 1e-3) -> np.ndarray:
    """Weights that minimise the mean logistic loss of ``pairs`` seeded random
    pairs (one row of ``better`` over one of ``worse``), by Newton steps on
    standardised measures."""
    scale = np.vstack([better, worse]).std(axis=0)
    scale[scale < 1e-12] = 1.0
    rng = np.random.default_rng(7)
    diff = (better[rng.integers(0, len(better), pairs)] - worse[rng.integers(0, len(worse), pairs)]) / scale
    w = np.zeros(diff.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(np.clip(diff @ w, -30, 30)))  # chance of the wrong order
        slope = ridge * w - diff.T @ p / pairs
        curve = (diff * (p * (1 - p))[:, None]).T @ diff / pairs + ridge * np.eye(len(w))
        step = np.linalg.solve(curve, slope)
        w -= step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-8:
            break
    return w / scale


def measure(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and the measures (``_x``) of every row of ``docs``, for
    :func:`train`.  A NULL text is measured like an empty one."""
    return _measures(docs.select(key, F.coalesce(F.col(text), F.lit("")).alias("_text"))).select(key, "_x")


def train(measured: DataFrame, label: str = "label", max_rows: int = 20_000, key: str = "doc_id") -> QualityModel:
    """Fit on measured rows (:func:`measure`) with a ``label`` of 0 or 1; other
    labels are ignored.

    The weights are fitted on at most ``max_rows`` rows, chosen by a hash of
    ``key`` and brought to the driver; more rows barely move nine weights.  The
    threshold is the worth below which as large a share of all labelled rows
    lies as carries label 0.  With one label missing, or without rows, every
    document scores the same."""
    rows = cut_lineage(measured.where(F.col(label).isin(0, 1)).select("_x", F.col(label).alias("_label"), F.col(key).alias("_key")))
    n, n_bad = rows.agg(F.count("*"), F.count_if(F.col("_label") == 0)).first()
    share = min(1.0, max_rows / max(1, n))
    chosen = rows.where(F.pmod(F.xxhash64("_key"), F.lit(1_000_000)) < F.lit(int(share * 1_000_000)))
    sample = chosen.select("_x", "_label").limit(max_rows).toPandas()
    x = np.array(sample["_x"].tolist(), dtype=float).reshape(-1, N_MEASURES)
    good = sample["_label"].to_numpy() == 1
    if good.all() or not good.any():
        return QualityModel((0.0,) * N_MEASURES, 0.0)
    weights = fit_pairs(x[good], x[~good])
    model = QualityModel(tuple(map(float, weights)), 0.0)
    threshold = rows.agg(F.percentile_approx(model.worth(F.col("_x")), n_bad / n, 10_000)).first()[0]
    return replace(model, threshold=threshold)


def score(docs: DataFrame, model: QualityModel, text: str = "text", at_threshold: float = 0.5) -> DataFrame:
    """Every row of ``docs`` as struct ``doc``, with its ``score`` in (0, 1).

    A NULL text is scored like an empty one; repeated rows score alike."""
    df = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    df = _measures(df.withColumn("_text", F.coalesce(F.col("doc")[text], F.lit(""))))
    return df.select("doc", model.score(F.col("_x"), at_threshold).alias("score"))
