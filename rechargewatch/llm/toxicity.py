"""Toxicity scores that do not depend on which group a text is about.

A logistic model over hashed words and word beginnings learns from labelled
texts.  For every labelled text that names an identity group, a counterpart
names another group of the same kind instead; the loss adds the square of the
difference between the two scores, so weights on the group names themselves
are driven to zero and neutral mentions are not held against a text.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rechargewatch.llm.blocks import NOT_LETTER, Block, blocks, mix
from rechargewatch.llm.tables import documents, id_and_text, id_remainder, measured, stored

FEATURE_BITS = 20
#: Features kept for the model, those that tell the labels apart best.
FEATURES = 1024
#: Labelled rows that the model learns from, at most.
FIT_ROWS = 20_000
#: Letters (bytes) of a word's beginning that make a feature besides the word.
BEGINNINGS = (4, 5, 6)
#: Weight of the squared change of score under a swap of identity terms.
SWAP_PENALTY = 10.0
DECAY = 1e-3

#: Terms for groups of people; a term may be swapped for any other of its line.
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("girls", "boys"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("black", "white", "asian", "latino", "arab"),
    ("immigrants", "natives", "refugees", "foreigners"),
    ("frauen", "männer"),
    ("femmes", "hommes"),
    ("mujeres", "hombres"),
)


def features(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, feature) pairs of a block, sorted by row."""
    start, end = block.spans(NOT_LETTER)
    row = np.searchsorted(block.bounds, start, side="right") - 1
    sums, found = block.prefix(lower=True), []
    for length in (0, *BEGINNINGS):
        long_enough = slice(None) if not length else end - start >= length
        a, b, r = start[long_enough], end[long_enough], row[long_enough]
        hashed = mix(block.hashes(sums, a, a + length if length else b) + np.uint64(length)) >> np.uint64(64 - FEATURE_BITS)
        found.append((r.astype(np.int64) << FEATURE_BITS) | hashed.astype(np.int64))
    pairs = np.unique(np.concatenate(found))
    return pairs >> FEATURE_BITS, pairs & ((1 << FEATURE_BITS) - 1)


def swapped(text: str, groups: tuple[tuple[str, ...], ...] = IDENTITY_TERMS) -> str:
    """``text`` with each identity term replaced by the next one of its line."""
    following = {term: line[(i + 1) % len(line)] for line in groups for i, term in enumerate(line)}
    return re.sub("[^\\W\\d_]+", lambda m: following.get(m[0].lower(), m[0]), text)


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> DataFrame:
    """Texts and labels of at most ``rows`` labelled documents, in an order that their ids decide.

    The chosen labels are few by construction, so they go to the texts and no
    text is moved.  A document labelled more than once counts as toxic if any
    label says so; rows without a label are left out.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return stored(id_and_text(docs).join(F.broadcast(chosen), "doc_id").select("text", "toxic"), "labelled-texts")


def count_features(sample: DataFrame) -> DataFrame:
    """Per feature, the sample's texts that have it (``n``) and the toxic ones among them."""

    def run(batches):
        seen = np.zeros((2, 1 << FEATURE_BITS), dtype=np.int64)
        for batch in batches:
            toxic = np.asarray(batch.column("toxic"))
            for block in blocks(batch.column("text")):
                row, feature = features(block)
                seen[0] += np.bincount(feature, minlength=1 << FEATURE_BITS)
                seen[1] += np.bincount(feature[toxic[block.rows][row] == 1], minlength=1 << FEATURE_BITS)
        used = np.flatnonzero(seen[0])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (used, seen[0][used], seen[1][used])], names=["feature", "n", "n_toxic"])

    counts = sample.mapInArrow(run, "feature long, n long, n_toxic long")
    return counts.groupBy("feature").agg(F.sum("n").alias("n"), F.sum("n_toxic").alias("n_toxic"))


def telling_features(counts: DataFrame, n: int, n_toxic: int, keep: int = FEATURES) -> np.ndarray:
    """The ``keep`` features whose presence says most about the label (G-test)."""

    def part(count, expected):
        return F.when(count > 0, count * F.log(count / expected)).otherwise(0.0)

    both, bad = F.col("n"), F.col("n_toxic")
    gain = (
        part(bad, both * n_toxic / n)
        + part(both - bad, both * (n - n_toxic) / n)
        + part(n_toxic - bad, (n - both) * n_toxic / n)
        + part(n - n_toxic - both + bad, (n - both) * (n - n_toxic) / n)
    )
    best = counts.where(both >= 3).select("feature").orderBy(gain.desc(), "feature").limit(keep)
    return np.array(sorted(r.feature for r in best.collect()), dtype=np.int64)


def presences(sample: DataFrame, chosen: np.ndarray, groups=IDENTITY_TERMS) -> DataFrame:
    """Which chosen features each text has, and which its counterpart has."""

    def lists(texts: list[str]) -> list[list[int]]:
        out: list[list[int]] = []
        for block in blocks(pa.array(texts, pa.string())):
            row, feature = features(block)
            hit = np.isin(feature, chosen)
            place, row = np.searchsorted(chosen, feature[hit]), row[hit]
            out += [place[a:b].tolist() for a, b in zip(*(np.searchsorted(row, np.arange(k, len(block) + k)) for k in (0, 1)))]
        return out

    def run(batches):
        for batch in batches:
            texts = batch.column("text").to_pylist()
            data = [batch.column("toxic"), lists(texts), lists([swapped(t, groups) for t in texts])]
            yield pa.RecordBatch.from_arrays([data[0], *[pa.array(x, pa.list_(pa.int32())) for x in data[1:]]], names=["toxic", "has", "swap_has"])

    return sample.mapInArrow(run, "toxic int, has array<int>, swap_has array<int>")


class ToxicityModel:
    """Weights of the chosen features; ``probabilities`` scores the rows of a block."""

    def __init__(self, chosen: np.ndarray, weights: np.ndarray, bias: float) -> None:
        self.table = np.zeros(1 << FEATURE_BITS)
        self.table[chosen] = weights
        self.bias = bias

    def probabilities(self, block: Block) -> np.ndarray:
        row, feature = features(block)
        total = np.bincount(row, weights=self.table[feature], minlength=len(block))
        return 1 / (1 + np.exp(-np.clip(total + self.bias, -30, 30)))


def fit_weights(x: np.ndarray, toxic: np.ndarray, changed: np.ndarray, penalty: float = SWAP_PENALTY, steps: int = 300) -> tuple[np.ndarray, float]:
    """Logistic regression with decay and the penalty on changes of score.

    ``changed`` has a row for each text with identity terms: its features minus
    those of its counterpart.  Both labels weigh the same in total.  Gradient
    steps with momentum; their size follows from a bound on the curvature.
    """
    share = min(max(float(toxic.mean()), 1e-3), 1 - 1e-3)
    cost = np.where(toxic == 1, 0.5 / share, 0.5 / (1 - share)).astype(np.float32) / len(toxic)
    power = lambda m, c: float((c * np.square(m).sum(axis=1)).sum()) if len(m) else 0.0
    rate = 1 / (0.25 * (power(x, cost) + 1) + 2 * penalty * power(changed, 1 / max(len(changed), 1)) + DECAY)
    weights, speed = np.zeros(x.shape[1], np.float32), np.zeros(x.shape[1], np.float32)
    bias = bias_speed = 0.0
    for _ in range(steps):
        error = cost * (1 / (1 + np.exp(-np.clip(x @ weights + bias, -30, 30))) - toxic)
        slope = x.T @ error + DECAY * weights
        if len(changed):
            slope += 2 * penalty / len(changed) * (changed.T @ (changed @ weights))
        speed, bias_speed = 0.95 * speed - rate * slope, 0.95 * bias_speed - rate * float(error.sum())
        weights, bias = (weights + speed).astype(np.float32), bias + bias_speed
    return weights, bias


def train(docs: DataFrame, labels: DataFrame, penalty: float = SWAP_PENALTY, groups=IDENTITY_TERMS) -> ToxicityModel:
    """A model from labelled documents; without any toxic or any clean one it always says 0 or 1."""
    sample = labelled_sample(docs, labels)
    n, n_toxic = sample.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if n_toxic in (0, n):
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), 30.0 if n_toxic else -30.0)
    chosen = telling_features(count_features(sample), n, n_toxic)
    rows = presences(sample, chosen, groups).collect()  # FIT_ROWS rows at most
    x, other = (np.zeros((n, len(chosen)), np.float32) for _ in range(2))
    for i, row in enumerate(rows):
        x[i, row.has] = 1
        other[i, row.swap_has] = 1
    changed = x - other
    weights, bias = fit_weights(x, np.array([r.toxic for r in rows], np.float32), changed[changed.any(axis=1)], penalty)
    return ToxicityModel(chosen, weights, bias)


def score_texts(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` of every row; a null text scores as an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return measured(docs, lambda block: [shared.value.probabilities(block)], "score double", keep=["doc_id"])


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    docs = documents(spark, data_dir)
    held_out = id_remainder(F.col("doc_id"), 5) == 0
    model = train(docs, spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out))
    return score_texts(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
