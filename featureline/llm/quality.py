"""Document quality from an additive model of lookup tables.

Each text is measured (lengths, shares of character kinds, repetition).  Boosting
visits the measures in turn and fits a shallow tree to one at a time, so that the
sum of a measure's trees is one table over its bins; the pairs that explain most
of what is left get a table over two measures' bins.  A score is the sum of the
entries that a text falls into, put through the logistic function.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureline.llm.words import encoded

FEATURES = (
    "log_words", "log_bytes", "word_length", "capitals", "digits", "marks", "stops", "non_ascii",
    "distinct_words", "distinct_lines", "line_words", "top_word",
)
BINS = 32
_KINDS = np.zeros((256, 5))
_KINDS[65:91, 0] = 1
_KINDS[48:58, 1] = 1
_KINDS[[i for i in range(33, 127) if not chr(i).isalnum() and chr(i) not in ".,"], 2] = 1
_KINDS[[ord("."), ord(",")], 3] = 1
_KINDS[128:, 4] = 1


def measures(texts) -> np.ndarray:
    """One row of ``FEATURES`` per text; an empty text measures zero throughout."""
    out = np.zeros((len(texts), len(FEATURES)))
    for i, text in enumerate(encoded(texts)):
        words = text.split()
        if not words:
            continue
        kinds = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _KINDS / len(text)
        counts = pd.Series(words).value_counts(sort=False).to_numpy() if len(words) > 5000 else np.fromiter(_counts(words).values(), int)
        lines = [line for line in text.split(b"\n") if line.strip()]
        out[i] = (
            np.log1p(len(words)), np.log1p(len(text)), len(text) / len(words), *kinds,
            len(counts) / len(words) ** 0.9, len(set(lines)) / len(lines), np.log1p(len(words) / len(lines)), counts.max() / len(words),
        )
    return out


def _counts(words: list[bytes]) -> dict[bytes, int]:
    counts: dict[bytes, int] = {}
    for word in words:
        counts[word] = counts.get(word, 0) + 1
    return counts


def _step(bins: np.ndarray, residual: np.ndarray, weight: np.ndarray, size: int) -> tuple[np.ndarray, float]:
    """The best tree with two splits on one binned measure, as a table, and the loss that it removes."""
    g, h = np.bincount(bins, residual, size), np.bincount(bins, weight, size)
    sums, weights = np.append(0, np.cumsum(g)), np.append(0, np.cumsum(h) + 1e-9)
    a, b = np.triu_indices(size + 1)
    parts = [(sums[a], weights[a]), (sums[b] - sums[a], weights[b] - weights[a]), (sums[-1] - sums[b], weights[-1] - weights[b])]
    gain = sum(s**2 / (w + 1.0) for s, w in parts)
    best = int(np.argmax(gain))
    values = [s[best] / (w[best] + 1.0) for s, w in parts]
    return np.repeat(values, [a[best], b[best] - a[best], size - b[best]]), float(gain[best])


@dataclass(frozen=True)
class AdditiveModel:
    edges: list[np.ndarray]
    start: float
    tables: list[np.ndarray]
    pairs: list[tuple[int, int, np.ndarray]]

    def bins(self, values: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, values[:, i], side="right") for i, e in enumerate(self.edges)])

    def score(self, values: np.ndarray) -> np.ndarray:
        bins = self.bins(values)
        total = self.start + sum(table[bins[:, i]] for i, table in enumerate(self.tables))
        total = total + sum((table[bins[:, i], bins[:, j]] for i, j, table in self.pairs), np.zeros(len(values)))
        return 1 / (1 + np.exp(-total))


def fit(values: np.ndarray, labels: np.ndarray, rounds: int = 60, rate: float = 0.3, n_pairs: int = 6) -> AdditiveModel:
    """Boost the single measures in turn, then the most useful pairs, on log-loss."""
    positive = (labels.sum() + 0.5) / (len(labels) + 1)
    edges = [np.unique(np.quantile(v, np.linspace(0, 1, BINS + 1)[1:-1])) if len(v) else np.empty(0) for v in values.T]
    model = AdditiveModel(edges, float(np.log(positive / (1 - positive))), [np.zeros(BINS) for _ in edges], [])
    bins, total = model.bins(values), np.full(len(labels), model.start)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return labels - chance, chance * (1 - chance)

    for _ in range(rounds):
        for i, table in enumerate(model.tables):
            step, _ = _step(bins[:, i], *slopes(), BINS)
            table += rate * step
            total += rate * step[bins[:, i]]

    def joint(i: int, j: int) -> tuple[np.ndarray, float]:
        """A four by four table over two measures, and the loss that it removes."""
        cell = bins[:, i] // 8 * 4 + bins[:, j] // 8
        residual, weight = slopes()
        g, h = np.bincount(cell, residual, 16), np.bincount(cell, weight, 16) + 1.0
        return np.kron((g / h).reshape(4, 4), np.ones((8, 8))), float((g**2 / h).sum())

    useful = sorted(combinations(range(len(edges)), 2), key=lambda p: -joint(*p)[1])[:n_pairs]
    tables = {p: np.zeros((BINS, BINS)) for p in useful}
    for _ in range(rounds // 3):
        for (i, j), table in tables.items():
            step, _ = joint(i, j)
            table += rate * step
            total += rate * step[bins[:, i], bins[:, j]]
    model.pairs.extend((i, j, table) for (i, j), table in tables.items())
    return model


def _measured(batches):
    for rows in batches:
        yield pd.DataFrame(measures(rows["text"]), columns=FEATURES).assign(label=rows["label"].to_numpy())


def train_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality", max_rows: int = 20_000) -> AdditiveModel:
    """Fit on at most ``max_rows`` labelled documents, those whose ids hash lowest.

    Rows with a missing label or id do not count.  Without labels every text
    scores one half.
    """
    known = labels.where(F.col(label_column).isin(0, 1)).select(labels[id_column].alias("doc_id"), F.col(label_column).cast("double").alias("label"))
    sample = known.where("doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_rows)
    named = docs.select(docs[id_column].alias("doc_id"), docs[text_column].alias("text"))
    rows = named.join(F.broadcast(sample), "doc_id").select("text", "label")
    kind = ", ".join(f"{name} double" for name in (*FEATURES, "label"))
    found = rows.mapInPandas(_measured, kind).toPandas().sort_values([*FEATURES, "label"])
    return fit(found[list(FEATURES)].to_numpy(), found["label"].to_numpy())


def score_quality(df: DataFrame, model: AdditiveModel, text_column: str = "text", out: str = "score") -> DataFrame:
    """Add the chance that a text is of good quality, from 0 to 1; missing texts count as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(measures(texts)))

    return df.withColumn(out, score(df[text_column]))
