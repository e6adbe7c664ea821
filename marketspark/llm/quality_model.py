"""Score document quality with a regularised quadratic discriminant.

Every text becomes a short vector of transformed statistics. Each class gets a mean and a covariance
shrunk towards the pooled one and its diagonal; a document's score is the posterior probability of
the good class, from the difference of the two Gaussian log densities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspark.llm.batches import with_columns
from marketspark.llm.words import split_words
from marketspark.sources.scratch import Scratch

#: Statistics of a text, all in 0..1 but the lengths.
STATISTICS = (
    "words", "word_length", "upper", "digits", "symbols", "marks", "line_ends",
    "repeated_words", "top_word", "doubled_words", "repeated_lines",
)
SYMBOLS = b"#*$%&|<>"


def text_statistics(texts: pa.Array) -> np.ndarray:
    """A row of transformed statistics for each text; NULL counts as empty."""
    texts = pc.fill_null(texts, "")
    kinds = np.zeros((256, 6))
    for byte in range(256):
        letter = chr(byte).isalpha() and byte < 128 or byte >= 128
        kinds[byte] = (
            65 <= byte <= 90, 48 <= byte <= 57, byte in SYMBOLS,
            33 <= byte < 127 and not letter and not 48 <= byte <= 57 and byte not in SYMBOLS,
            byte == 10, byte not in b" \t\n\x0b\x0c\r" and byte & 0xC0 != 0x80,
        )
    words = split_words(texts)
    rows = np.zeros((len(texts), len(STATISTICS)))
    for i, text in enumerate(texts.cast(pa.binary()).to_pylist()):
        upper, digits, symbols, marks, line_ends, shown = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ kinds
        codes = words.codes[words.starts[i] : words.starts[i + 1]]
        n, size = len(codes), max(shown, 1)
        counts = np.unique(codes, return_counts=True)[1] if n else np.ones(1)
        lines = [line for line in text.split(b"\n") if line.strip()]
        rows[i] = (
            n, shown / max(n, 1), upper / size, digits / size, symbols / size, marks / size,
            line_ends / max(n, 1), 1 - len(counts) / max(n, 1) if n else 0, (counts.max() - 1) / max(n, 1),
            (codes[1:] == codes[:-1]).mean() if n > 1 else 0, 1 - len(set(lines)) / len(lines) if lines else 0,
        )
    shares = rows[:, 2:]
    return np.hstack([np.log1p(rows[:, :2]), np.sqrt(np.clip(shares, 0, 1))])


@dataclass
class Discriminant:
    """Class means, inverse Cholesky factors of the covariances, and log prior minus half log determinant."""

    means: np.ndarray
    factors: np.ndarray
    offsets: np.ndarray

    @classmethod
    def fit(cls, counts: np.ndarray, sums: np.ndarray, products: np.ndarray, shrinkage: float) -> Discriminant:
        """From each class's row count, sum of vectors and sum of outer products."""
        counts = np.maximum(counts, 1e-9)
        means = sums / counts[:, None]
        scatter = products - counts[:, None, None] * means[:, :, None] * means[:, None, :]
        pooled = scatter.sum(axis=0) / max(counts.sum(), 1)
        target = (pooled + np.diag(np.diag(pooled))) / 2 + 1e-4 * np.eye(len(pooled))
        # A class with few rows leans on the pooled covariance more.
        weights = 1 - (1 - shrinkage) * counts / (counts + 10 * len(pooled))
        covariances = [(1 - w) * s / n + w * target for w, s, n in zip(weights, scatter, counts)]
        roots = [np.linalg.cholesky(c) for c in covariances]
        offsets = [np.log((n + 1) / (counts.sum() + 2)) - np.log(np.diag(r)).sum() for n, r in zip(counts, roots)]
        return cls(means, np.array([np.linalg.inv(r) for r in roots]), np.array(offsets))

    def probability(self, vectors: np.ndarray) -> np.ndarray:
        """The posterior probability of class 1."""
        distances = [(((vectors - m) @ f.T) ** 2).sum(axis=1) for m, f in zip(self.means, self.factors)]
        bad, good = (o - d / 2 for o, d in zip(self.offsets, distances))
        return 1 / (1 + np.exp(np.clip(bad - good, -700, 700)))


def fit_quality(statistics: DataFrame, labels: DataFrame, shrinkage: float = 0.1) -> Discriminant:
    """Fit on all labelled rows: `statistics` (doc_id, stats) joined with `labels` (doc_id, quality).

    Spark adds up each class's moments; only two small matrices reach the driver.
    """
    size = len(STATISTICS)
    known = labels.where("quality IN (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    joined = statistics.join(known, "doc_id").select("stats", "quality")

    def moments(batches):
        total = np.zeros((2, 1 + size + size * size))
        for batch in batches:
            vectors = batch.column(0).flatten().to_numpy().reshape(-1, size)
            classes = batch.column(1).to_numpy()
            for k in (0, 1):
                own = vectors[classes == k]
                total[k] += np.concatenate([[len(own)], own.sum(axis=0), (own.T @ own).ravel()])
        places = np.arange(total.size)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(total.ravel())], ["place", "value"])

    rows = joined.mapInArrow(moments, "place long, value double").groupBy("place").agg(F.sum("value")).collect()
    total = np.zeros(2 * (1 + size + size * size))
    for place, value in rows:
        total[place] = value
    total = total.reshape(2, -1)
    products = total[:, 1 + size :].reshape(2, size, size)
    return Discriminant.fit(total[:, 0], total[:, 1 : 1 + size], products, shrinkage)


def measure_texts(docs: DataFrame) -> DataFrame:
    """Add `__stats`, the statistics of `text` that the model uses."""

    def measure(texts: pa.Array) -> list[pa.Array]:
        values = text_statistics(texts)
        offsets = pa.array(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1])
        return [pa.ListArray.from_arrays(offsets, pa.array(values.ravel()))]

    return with_columns(docs, "text", "__stats array<double>", lambda: measure)


def score_quality(docs: DataFrame, labels: DataFrame, learn: str = "true", cutoff: float = 0.3) -> DataFrame:
    """Add `score`, the probability that a document is good, and `predicted`, 1 at `cutoff` or above.

    The model learns from the rows of `labels` whose doc_id meets the SQL condition `learn`, and sees
    nothing of a document but its text. NULL and empty texts get the score of an empty text. Labels
    other than 0 and 1 are ignored, a document labelled twice counts as its lower label, and without
    any labels all scores are one half. Texts of any length are measured whole. Columns named `score` or
    `predicted` are replaced.
    """
    return score_measured(measure_texts(docs), labels, learn, cutoff)


def score_measured(measured: DataFrame, labels: DataFrame, learn: str, cutoff: float = 0.3) -> DataFrame:
    """`score_quality` for documents that `measure_texts` has measured; their texts may be gone."""
    measured = Scratch(measured.sparkSession, "quality-model").keep(measured, "statistics")
    training = measured.select("doc_id", F.col("__stats").alias("stats")).dropDuplicates(["doc_id"])
    model = fit_quality(training, labels.where(learn))

    def score(stats: pa.Array) -> list[pa.Array]:
        values = model.probability(stats.flatten().to_numpy().reshape(len(stats), -1))
        return [pa.array(values), pa.array((values >= cutoff).astype(np.int32))]

    scored = with_columns(measured, "__stats", "score double, predicted int", lambda: score)
    return scored.drop("__stats")


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document with a model that never saw a fifth of the labels, marked `held_out`."""
    fold = "crc32(cast(cast(doc_id AS string) AS binary)) % 5"
    measured = measure_texts(docs.select("doc_id", "text")).drop("text")
    scored = score_measured(measured, labels, f"{fold} <> 0")
    return scored.select("doc_id", F.expr(f"{fold} = 0").alias("held_out"), "score", "predicted")
