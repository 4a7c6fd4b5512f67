"""Toxic documents, found with a string-kernel support vector machine.

Two words are alike by the letters they share in the same order, three at a
time and with gaps allowed, so ``idxiot`` and ``i.d.i.o.t`` stay close to
``idiot``.  A few landmark words span the kernel's feature space (the Nyström
method).  A sentence is described by how close its nearest word comes to each
landmark, and a linear machine separates toxic sentences from others.

Labels belong to documents, not sentences.  Training therefore takes from
every toxic document the sentence that looks most toxic so far, and repeats.
A document is as toxic as its worst sentence.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.llm.labelled import held_out, training_rows
from gavel.llm.tables import written

# The largest number of labelled documents of either class that training reads, and their longest text.
PER_CLASS = 1500
LONGEST = 20_000
LANDMARKS = 64
_DECAY, _REACH, _WIDTH, _POWER = 0.8, 6, 16, 3
_TRIPLES = np.array([t for t in combinations(range(_WIDTH), 3) if t[2] - t[0] < _REACH])
_WEIGHTS = _DECAY ** (_TRIPLES[:, 2] - _TRIPLES[:, 0] - 2.0)
_REMEMBERED = 200_000
_SENTENCE = re.compile(r"[.!?]+(?=\s|$)|\n+")
_SPELT_OUT = re.compile(r"(?<!\S)(?:\w ){2,}\w(?!\S)")
_MARKS = str.maketrans("", "", "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")


def sentences(text: str | None) -> list[list[str]]:
    """Words of each sentence without punctuation; letters spelt out one by one are one word."""
    joined = _SPELT_OUT.sub(lambda m: m[0].replace(" ", ""), (text or "").lower())
    found = (part.translate(_MARKS).split() for part in _SENTENCE.split(joined))
    return [words for words in found if words]


def _triples(words: list[str]) -> np.ndarray:
    """Codes of the letter triples of each word of up to 16 letters; 0 where there is none."""
    letters = np.array(words, dtype=f"U{_WIDTH}").view(np.uint32).reshape(len(words), _WIDTH).astype(np.int32)
    codes = np.where((letters >= 97) & (letters <= 122), letters - 96, np.where(letters > 0, 27 + letters % 5, 0))
    a, b, c = (codes[:, _TRIPLES[:, i]] for i in range(3))
    return np.where(c > 0, (a << 10) | (b << 5) | c, 0)


class Kernel:
    """Similarity of words to fixed landmarks: 1 for a landmark itself, 0 for no common triple."""

    def __init__(self, landmarks: list[str]):
        codes = _triples(landmarks)
        used = np.unique(codes[codes > 0])
        self.column = np.zeros(1 << 15, dtype=np.int32)
        self.column[used] = np.arange(1, len(used) + 1)
        self.width = len(used) + 1
        self.landmarks = self._features(codes).T
        self.known: dict[str, int] = {}
        self.values = np.zeros((0, len(landmarks)), dtype=np.float32)

    def _features(self, codes: np.ndarray) -> np.ndarray:
        at, which = np.nonzero(self.column[codes])
        cells = at * self.width + self.column[codes[at, which]]
        sums = np.bincount(cells, _WEIGHTS[which], minlength=len(codes) * self.width).reshape(len(codes), -1)
        size = np.sqrt(((codes > 0) * _WEIGHTS**2).sum(1))
        return sums / np.maximum(size, 1e-9)[:, None]

    def _compare(self, words: list[str]) -> np.ndarray:
        """Longer words count as their overlapping pieces of 16 letters, the nearest of which decides."""
        pieces = [[w[i : i + _WIDTH] for i in range(0, max(1, len(w) - _WIDTH // 2), _WIDTH // 2)] for w in words]
        near = np.concatenate(
            [
                self._features(_triples(flat[i : i + 2048])) @ self.landmarks
                for flat in [[p for ps in pieces for p in ps]]
                for i in range(0, len(flat), 2048)
            ]
        )
        # the power keeps equal words at 1 and moves chance likeness towards 0
        return np.maximum.reduceat(near, np.cumsum([0] + [len(p) for p in pieces[:-1]])).astype(np.float32) ** _POWER

    def describe(self, parts: list[list[str]]) -> np.ndarray:
        """One row for each sentence: its best similarity to every landmark."""
        if not parts:
            return np.zeros((1, self.values.shape[1]), dtype=np.float32)
        flat = [w for part in parts for w in part]
        new = [w for w in dict.fromkeys(flat) if w not in self.known]
        if len(self.known) + len(new) > len(self.values):
            # full: start again with room for the usual number of words, or for this text's
            self.known, new = {}, list(dict.fromkeys(flat))
            self.values = np.empty((max(_REMEMBERED, len(new)), self.values.shape[1]), dtype=np.float32)
        if new:
            at = len(self.known)
            self.values[at : at + len(new)] = self._compare(new)
            self.known.update(zip(new, range(at, at + len(new))))
        rows = self.values[np.fromiter(map(self.known.__getitem__, flat), np.int64, len(flat))]
        return np.maximum.reduceat(rows, np.cumsum([0] + [len(p) for p in parts[:-1]]))


@dataclass
class Model:
    """Landmarks, the machine's weight for each, its offset, and the scale that turns margins into chances."""

    landmarks: list[str]
    weights: np.ndarray
    offset: float
    scale: tuple[float, float]

    def chance(self, margin: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.scale[0] * margin + self.scale[1], -30, 30)))


def _landmarks(texts: list[Counter], toxic: np.ndarray) -> list[str]:
    """Words that tell toxic documents apart, each chosen for those without one so far, then usual words."""
    seen, n = [Counter(), Counter()], np.bincount(toxic, minlength=2)
    for words, label in zip(texts, toxic):
        seen[label].update(words.keys())
    # twice as common among toxic documents at least
    telling = {w for w, c in seen[1].items() if c >= 2 and len(w) >= 3 and c / n[1] > 2 * seen[0][w] / n[0]}
    left = [words.keys() & telling for words, label in zip(texts, toxic) if label]
    marked: list[str] = []
    while len(marked) < LANDMARKS * 3 // 4:
        gain = Counter(w for words in left for w in words)
        best = min(gain, key=lambda w: (2 * seen[0][w] * n[1] / n[0] - gain[w], w), default=None)
        if best is None or gain[best] < 2:
            break
        marked.append(best)
        left = [words for words in left if best not in words]
    usual = [w for w, _ in sorted(seen[0].items(), key=lambda x: (-x[1], x[0])) if len(w) >= 3 and w not in marked]
    return marked + usual[: LANDMARKS // 4]


def _separate(x: np.ndarray, y: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """Linear machine with squared hinge loss, solved by Newton steps; the last weight is the offset."""
    x = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(x.shape[1])
    ridge = np.eye(len(w))
    ridge[-1, -1] = 1e-6
    for _ in range(30):
        inside = y * (x @ w) < 1
        a, c = x[inside], cost[inside]
        new = np.linalg.solve(ridge + (a * c[:, None]).T @ a, (a * c[:, None]).T @ y[inside])
        if np.allclose(new, w, atol=1e-8):
            break
        w = new
    return w


def fit(texts: list[str], labels: list[int]) -> Model:
    """Train on whole documents; with one class only, every text gets that class's share."""
    toxic = np.array(labels, dtype=np.int64)
    parts = [sentences(t) for t in texts]
    landmarks = _landmarks([Counter(w for p in ps for w in p) for ps in parts], toxic) if 0 < toxic.sum() < len(toxic) else []
    if not landmarks:
        share = min(max(toxic.mean() if len(toxic) else 0.0, 1e-6), 1 - 1e-6)
        return Model(["none"], np.zeros(1), 0.0, (1.0, float(np.log(share / (1 - share)))))
    kernel = Kernel(landmarks)
    rows = [kernel.describe(p) for p in parts]
    values, vectors = np.linalg.eigh(kernel._compare(landmarks).astype(np.float64) + 1e-3 * np.eye(len(landmarks)))
    spread = vectors / np.sqrt(np.maximum(values, 1e-3)) @ vectors.T
    weights = np.concatenate([np.arange(len(landmarks)) < len(landmarks) - LANDMARKS // 4, [0.0]]).astype(np.float64)
    for _ in range(5):
        worst = np.stack([r[np.argmax(r @ weights[:-1])] for r in rows])
        w = _separate(worst @ spread, 2.0 * toxic - 1, 10.0 / np.bincount(toxic)[toxic] * len(toxic) / 2)
        weights = np.concatenate([spread @ w[:-1], w[-1:]])
    margin = np.array([(r @ weights[:-1]).max() for r in rows]) + weights[-1]
    x, scale = np.stack([margin, np.ones(len(margin))], axis=1), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ scale, -30, 30)))
        bend = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2)
        scale = scale + np.linalg.solve(bend, x.T @ (toxic - p) - 0.1 * (scale - [1.0, 0.0]))
    return Model(landmarks, weights[:-1], float(weights[-1]), (float(scale[0]), float(scale[1])))


def _scores(model: Model):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kernel = Kernel(model.landmarks)
        for batch in batches:
            margin = np.array([(kernel.describe(sentences(t)) @ model.weights).max() for t in batch["text"]])
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": model.chance(margin + model.offset)})

    return run


def toxicity(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS, longest: int = LONGEST) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) of every row of ``docs``.

    The model learns from the texts of labelled documents outside the held
    out fifth, and from nothing else: at most ``per_class`` of each class, drawn
    from those of at most ``longest`` characters.  Texts of any length are scored whole.  Null and empty texts are scored as texts without any word.  Labels
    other than 0 and 1 are ignored; without labels every score is near 0.
    Rows without a ``doc_id`` are left out, repeated rows are scored each.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    short = docs.where(F.length("text") <= longest)
    able = labels.select("doc_id", "toxic").join(short.select("doc_id"), "doc_id", "left_semi")
    sample = (
        short.join(F.broadcast(training_rows(able, "toxic", per_class)), "doc_id")
        .orderBy("doc_id", "label", "text")
        .toPandas()
    )
    model = fit(sample["text"].tolist(), sample["label"].tolist())
    scored = written(docs.mapInPandas(_scores(model), "doc_id long, score double"), "scores")
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that score 0.5 or more; all other rows and columns stay."""
    toxic = toxicity(docs, labels).where("predicted = 1").select(F.col("doc_id").alias("_toxic")).distinct()
    return docs.join(toxic, docs["doc_id"] == toxic["_toxic"], "left_anti")


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of the whole ``documents`` table, learnt from ``labels``."""
    return toxicity(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
