"""Toxicity scores from a support vector machine over gapped letter subsequences."""

from __future__ import annotations

import math
import re
import string
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from itertools import combinations, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsift.llm.byte_hashes import mix
from logsift.llm.tables import read_table, saved
from logsift.llm.worker_memory import release_kept

TRAINING_SENTENCES = 20_000  # of either label, about
TRAINING_DOCUMENTS = 8_000  # about so many labelled documents are learnt from
SENTENCE_WORDS = 40
LEAST_LANDMARKS = 16
VARIANT = 0.5  # kernel value from which a landmark stands for another word too
ORDER = 3  # letters in a subsequence
DECAY = 0.5  # for each letter that it spans
POWER = 2  # makes close words count more
SHARED_BY = 2  # toxic documents that a word must mark to count
LONGEST = 20
MOST_CACHED = 300_000
TEXTS_AT_ONCE = 500
SUBSEQUENCES_AT_ONCE = 1 << 19  # so that a task's arrays stay small

_CELL_BITS = 15  # subsequences are told apart by so many bits of a hash
_FACTORS = mix(np.arange(1, ORDER + 1, dtype=np.uint64)) | np.uint64(1)
_END = re.compile(r"[.!?]\s|[。！？\n]")
_ACCENTS = re.compile("[\u0300-\u036f]+")
_UNSPACED = re.compile("[\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\U00020000-\U0003ffff]+")  # Chinese and Japanese
_SPELLED = re.compile(r"(?<!\S)\w(?: \w){2,}(?!\S)")


def _syllables(run: re.Match[str]) -> str:
    """Each two neighbours of a run of syllable signs as a word of its own, of four letters: a sign says as much as two letters."""
    signs = [c + chr(0xF0000 + ord(c) % 0xFFFE) for c in unicodedata.normalize("NFC", run[0])]
    return f" {' '.join(a + b for a, b in pairwise(signs)) or signs[0]} "


def plain(text: str) -> str:
    """The text in lower case, without accents, with s p e l l e d words joined.

    Scripts without spaces are cut into overlapping pairs of signs.
    """
    if not text.isascii():
        text = _UNSPACED.sub(_syllables, _ACCENTS.sub("", unicodedata.normalize("NFD", text)))
    return _SPELLED.sub(lambda m: m[0].replace(" ", ""), text.lower())


def sentences(text: str) -> Iterator[list[str]]:
    """The words of each sentence, at most SENTENCE_WORDS at a time."""
    for sentence in _END.split(plain(text)):
        words = sentence.split()
        for k in range(0, len(words), SENTENCE_WORDS):
            yield words[k : k + SENTENCE_WORDS]


def _windows(word: str) -> list[str]:
    """The letters of a word; those of a very long one in overlapping parts."""
    letters = "".join(c for c in word if c.isalpha() or c >= "\U000f0000")
    return [letters[k : k + LONGEST] for k in range(0, max(1, len(letters) - LONGEST // 2), LONGEST // 2)] if len(letters) > LONGEST else [letters]


def subsequences(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """For words of one length: the cell of each subsequence of ORDER letters, and the weights by how far they stretch.

    The weights are scaled so that every word's subsequence vector has length 1.
    """
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1).astype(np.uint64)
    places = np.array(list(combinations(range(codes.shape[1]), ORDER)))
    found = np.zeros((len(words), len(places)), np.uint64)
    for k, factor in enumerate(_FACTORS):
        found += (codes * factor)[:, places[:, k]]
    found = (found >> np.uint64(64 - _CELL_BITS)).astype(np.int64)
    weight = DECAY ** (places[:, -1] - places[:, 0] + 1.0)
    row = np.repeat(np.arange(len(words)), len(places))
    cells, same = np.unique(found.ravel() + (row << _CELL_BITS), return_inverse=True)
    totals = np.bincount(same, np.tile(weight, len(words)))
    norm = np.sqrt(np.bincount(cells >> _CELL_BITS, totals**2))
    return found, weight / norm[:, None]


def kernel(words: list[str], landmarks: np.ndarray) -> np.ndarray:
    """How alike each word is to each landmark (`landmark_table`), from 0 to 1."""
    out = np.zeros((len(words), landmarks.shape[1]), np.float32)
    sizes = np.array([len(w) for w in words])
    for size in np.unique(sizes[sizes >= ORDER]):
        for rows in np.array_split(at := np.flatnonzero(sizes == size), len(at) * math.comb(int(size), ORDER) // SUBSEQUENCES_AT_ONCE + 1):
            found, weight = subsequences([words[k] for k in rows])
            total = np.zeros((len(rows), landmarks.shape[1]), np.float32)
            for k in range(found.shape[1]):
                total += landmarks[found[:, k]] * weight[:, k, None].astype(np.float32)
            out[rows] = total
    return np.minimum(out, 1) ** POWER


def landmark_table(words: list[str]) -> np.ndarray:
    """The subsequence vectors of the landmarks, one in each column."""
    table = np.zeros((1 << _CELL_BITS, len(words)), np.float32)
    for k, word in enumerate(words):
        found, weight = subsequences([word])
        np.add.at(table[:, k], found[0], weight[0])
    return table


def marking(toxic: np.ndarray, clean: np.ndarray, usual: np.ndarray | float) -> np.ndarray:
    """Which words mark toxic documents.

    `toxic` and `clean` count the documents of either label that have each word.
    Where a word is in toxic documents with the chance `usual`, chance must give less
    than one word like it among all.
    """
    times = np.maximum(toxic + clean, 1)
    share, usual = toxic / times, np.clip(usual, 1e-12, 1 - 1e-12)
    surprise = times * (share * np.log(np.maximum(share, 1e-12) / usual) + (1 - share) * np.log(np.maximum(1 - share, 1e-12) / (1 - usual)))
    return (share > usual) & (surprise > np.log(len(toxic)))


def marking_pairs(split: list[list[str]], documents: Iterable[int], toxic: Iterable[bool], odds: float = 1) -> frozenset[str]:
    """The pairs of neighbouring words that mark toxic documents more than either word does.

    `split` holds the words of sentences; each belongs to one of `documents`, with its
    label. Where toxic documents have `odds` times as many of their sentences here as
    clean ones, the difference is not held against a pair.
    """
    rows = [([w.strip(string.punctuation) for w in words], d, t) for words, d, t in zip(split, documents, toxic, strict=True)]

    def count(units: Callable[[list[str]], Iterable[str]], label: bool) -> Counter[str]:
        return Counter(unit for unit, _ in {(unit, d) for words, d, t in rows if t == label for unit in units(words)})

    def joined(words: list[str]) -> Iterator[str]:
        return (f"{a} {b}" for a, b in pairwise(words) if a and b and len(a) + len(b) <= LONGEST)

    marks, spares = count(joined, True), count(joined, False)
    pairs = sorted(marks.keys() | spares.keys())
    if not pairs:
        return frozenset()
    single, other = count(iter, True), count(iter, False)
    share = {w: n / (n + other[w]) for w, n in single.items()}
    usual = [max(share.get(w, 0.0) for w in pair.split(" ")) for pair in pairs]
    usual = odds * np.array(usual) / (1 + (odds - 1) * np.array(usual))
    chosen = marking(np.array([marks[p] for p in pairs]), np.array([spares[p] for p in pairs]), usual)
    return frozenset(np.array(pairs, object)[chosen])


def units(words: list[str], pairs: frozenset[str]) -> set[str]:
    """The words of a text, and those of the `pairs` that it has."""
    found = set(words)
    if not found.isdisjoint(pair.split(" ")[0] for pair in pairs):
        found.update(pairs.intersection(map(" ".join, pairwise(w.strip(string.punctuation) for w in words))))
    return found


def choose_landmarks(words: list[str], excess: np.ndarray, toxic: np.ndarray, clean: np.ndarray) -> list[str]:
    """The words with the highest `excess`, and all others that mark toxic documents and are no variants of those chosen.

    `toxic` and `clean` count the documents of either label that have each word.
    """
    order = np.lexsort((np.arange(len(words)), -excess))
    chosen = [words[k] for k in order[:LEAST_LANDMARKS]]
    marks = marking(toxic, clean, toxic.sum() / (toxic.sum() + clean.sum()))
    others = [words[k] for k in order[LEAST_LANDMARKS:] if marks[k]]
    if not others:
        return chosen
    covered = kernel(others, landmark_table(chosen)).max(1) >= VARIANT
    for k, word in enumerate(others):
        if not covered[k]:
            chosen.append(word)
            covered |= kernel(others, landmark_table([word]))[:, 0] >= VARIANT
    return chosen


class Model(NamedTuple):
    pairs: frozenset[str]  # of neighbouring words that count as one more word
    landmarks: np.ndarray
    weights: np.ndarray  # of a word's kernel values
    offset: float
    slope: float
    shift: float

    def words(self, words: Iterable[str]) -> dict[str, float]:
        """How toxic each word is: above 0 for those that mark toxic sentences."""
        words = list(words)
        parts = [(k, part) for k, word in enumerate(words) for part in _windows(word)]
        values = kernel([part for _, part in parts], self.landmarks) @ self.weights + self.offset
        out = np.full(len(words), -np.inf)
        np.maximum.at(out, [k for k, _ in parts], values)
        return dict(zip(words, out.tolist(), strict=True))

    def score(self, margin: float) -> float:
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, self.slope * margin + self.shift))))


def _margins(model: Model) -> Callable[[list[str]], list[float]]:
    """Finds the most toxic word of texts, and remembers words."""
    release_kept()
    known: dict[str, float] = {}

    def margins(texts: list[str]) -> list[float]:
        out = []
        for lo in range(0, len(texts), TEXTS_AT_ONCE):
            split = [units(plain(t).split(), model.pairs) for t in texts[lo : lo + TEXTS_AT_ONCE]]
            every = set().union(*split)
            new = every.difference(known)
            if len(known) + len(new) > MOST_CACHED:
                known.clear()
                new = every
            known.update(model.words(new))
            out += [max(map(known.__getitem__, words), default=model.offset) for words in split]
        return out

    return margins


def support_vectors(features: np.ndarray, toxic: np.ndarray, clean: np.ndarray, steps: int = 2000, penalty: float = 1e-5) -> np.ndarray:
    """Weights of a linear support vector machine, the offset last; each row counts as toxic and as clean by the weights given."""
    features = np.column_stack([features, np.ones(len(features))])
    weights, mean, passed = (np.zeros(features.shape[1]) for _ in range(3))
    for step in range(steps):
        value = features @ weights
        slope = (toxic * (value < 1) - clean * (value > -1)) @ features - penalty * weights
        passed += slope**2
        weights += 0.2 * slope / np.sqrt(passed + 1e-12)
        if step >= steps // 2:
            mean += weights / (steps - steps // 2)
    return mean


def fit_scores(margins: np.ndarray, positive: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic curve through the labels."""
    x = np.column_stack([margins, np.ones(len(margins))])
    target = np.where(positive, (positive.sum() + 1) / (positive.sum() + 2), 1 / ((~positive).sum() + 2))
    curve = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
        curve += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (target - p) - 1e-3 * curve)
    return float(curve[0]), float(curve[1])


def train(labelled: DataFrame) -> Model | None:
    """A model from the columns text and toxic (boolean) of labelled documents; none without both labels.

    About TRAINING_SENTENCES from documents of either label train the machine,
    and all documents the scores. The
    landmarks are the words that toxic documents' sentences have more often
    (`choose_landmarks`).
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(" ".join(s), *row[1:]) for row in zip(*(c.to_pylist() for c in batch.columns), strict=True) for s in sentences(row[0]) if s]
            kinds = pa.string(), pa.bool_(), pa.int64()
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], ["sentence", "toxic", "document"])

    labelled = labelled.select("text", "toxic", F.xxhash64("text").alias("document")).dropna()
    found = labelled.mapInArrow(cut, "sentence string, toxic boolean, document long")
    counts = {row.toxic: row["count"] for row in found.groupBy("toxic").count().collect()}
    if len(counts) < 2:
        return None
    fractions = {t: min(1.0, TRAINING_SENTENCES / n) for t, n in counts.items()}
    rows = found.sampleBy("toxic", fractions, seed=2).toPandas()
    split = [sentence.split() for sentence in rows.sentence]
    pairs = marking_pairs(split, rows.document, rows.toxic, max(1.0, fractions[True] / fractions[False]))
    parts = [{part for unit in units(words, pairs) for part in _windows(unit) if len(part) >= ORDER} for words in split]
    words = sorted(set().union(*parts))
    if not words or rows.toxic.nunique() < 2:
        return None
    number = {w: k for k, w in enumerate(words)}
    document = np.repeat(np.unique(rows.document, return_inverse=True)[1], [len(p) for p in parts])
    word = np.array([number[w] for p in parts for w in p])
    toxic = np.repeat(rows.toxic.to_numpy(bool), [len(p) for p in parts])
    # Count documents, not sentences: else the odd words of one long document would stand out.
    (toxic_document, toxic_word), (clean_document, clean_word) = (np.unique(np.stack([document[t], word[t]]), axis=1) for t in (toxic, ~toxic))
    mine, other = (np.bincount(w, minlength=len(words)) / max(len(np.unique(d)), 1) for d, w in ((toxic_document, toxic_word), (clean_document, clean_word)))
    excess = (mine - other) / np.sqrt(np.maximum(mine + other, 1e-12))
    landmarks = choose_landmarks(words, excess, *(np.bincount(w, minlength=len(words)) for w in (toxic_word, clean_word)))

    table = landmark_table(landmarks)
    values, vectors = np.linalg.eigh(kernel(landmarks, table).astype(float))
    spread = vectors / np.sqrt(np.maximum(values, 1e-2)) @ vectors.T  # from kernel values to features
    features = kernel(words, table) @ spread
    near = np.abs(features).max(1) > 0.02
    worth = excess
    for _ in range(3):  # a toxic document counts by the word that is its worst so far
        order = np.lexsort((worth[toxic_word], toxic_document))
        worst = toxic_word[order][np.append(np.diff(toxic_document[order]) != 0, True)]
        weight = np.bincount(worst, minlength=len(words))
        weight = np.where(weight >= SHARED_BY, weight, 0) / len(worst)
        # Words unlike any landmark are all the same to the machine.
        grouped = [np.append(x[near], x[~near].sum()) for x in (weight, other)]
        weights = support_vectors(np.vstack([features[near], np.zeros(len(landmarks))]), *grouped)
        worth = features @ weights[:-1]
    model = Model(pairs, table, (spread @ weights[:-1]).astype(np.float32), float(weights[-1]), 1.0, 0.0)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        margins = _margins(model)
        for batch in batches:
            found = [m for lo in range(0, len(batch), TEXTS_AT_ONCE) for m in margins(batch.column(0).slice(lo, TEXTS_AT_ONCE).to_pylist())]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.float64()), batch.column(1)], ["margin", "toxic"])

    measured = labelled.select("text", "toxic").mapInArrow(measure, "margin double, toxic boolean").toPandas()
    return model._replace(**dict(zip(("slope", "shift"), fit_scores(measured.margin.to_numpy(), measured.toxic.to_numpy(bool)), strict=True)))


def score_toxicity(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", toxic: str = "toxic", learn_from: Column | None = None) -> DataFrame:
    """`documents` with `score` (0 to 1, higher for texts that are likelier toxic) in place of the column `text`.

    A text is as toxic as its worst sentence, and that as its worst word: the one
    most alike, in its gapped subsequences of letters, to words that mark toxic
    sentences. So inserted, dropped and spaced letters don't hide an insult. Pairs of
    neighbouring words that mark toxic sentences more than their words do count as
    words too. Chinese and Japanese are read in pairs of signs. `labels` holds `key` and
    `toxic` (1 or 0, null for unknown); only documents for which `learn_from` holds
    are learnt from. Without both labels all scores are 0. Null and empty texts get
    the score of a text without any such word.
    """
    known = labels.select(F.col(key).alias("_key"), (F.col(toxic) == 1).alias("toxic")).dropna().dropDuplicates(["_key"])
    source = documents if learn_from is None else documents.where(learn_from)
    # Ids first: the few chosen ones are then sent to where the texts are.
    known = saved(source.select(F.col(key).alias("_key")).join(known, "_key"), "labelled-ids")
    chosen = F.broadcast(known.sample(min(1.0, TRAINING_DOCUMENTS / max(known.count(), 1)), seed=3))
    texts = source.select(F.col(key).alias("_key"), F.col(text).alias("text")).join(chosen, "_key")
    model = train(saved(texts, "labelled-texts"))
    others = [c for c in documents.columns if c != text]
    if model is None:
        return documents.select(*others, F.lit(0.0).alias("score"))
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(T.DoubleType())  # so that the other columns, which may hold the texts again, stay where they are
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        margins = _margins(model)
        for batch in batches:
            found = []
            for lo in range(0, len(batch), TEXTS_AT_ONCE):
                found += map(model.score, margins([t or "" for t in batch.slice(lo, TEXTS_AT_ONCE).to_pylist()]))
            yield pa.array(found, pa.float64())

    return documents.select(*others, score(text).alias("score"))


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity score; a fifth of the documents is held out from learning."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    scored = score_toxicity(documents, read_table(spark, tables_dir, "labels"), learn_from=~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
