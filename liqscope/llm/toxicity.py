"""Toxic text found by compression distance.

Two zstandard dictionaries are trained, one on fragments typical of toxic texts and one on ordinary
words that hold none of those fragments. A window of text that the toxic dictionary shortens more than
the ordinary one speaks for toxicity; how many such words make a text toxic is calibrated on labelled
documents that neither dictionary saw.
"""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Labelled documents of each class, at most, from which the dictionaries and thresholds are fitted.
SAMPLE = 2000
FRAGMENT = 6
#: Words are compressed in overlapping windows of this many bytes, so that a long ending cannot hide a toxic stem.
WINDOW = 8
#: Saved bytes from which a word counts, each with a weight of its own.
LEVELS = np.arange(1, 6)
#: zstandard looks for no match in the last bytes of its input; these keep the text clear of the end.
TAIL = b"\n" * 12
REMEMBERED = 500_000


def spaced_words(text: str) -> list[bytes]:
    """The words of a text in lower case, each with the spaces around it."""
    return [b" %b " % w for w in text.lower().encode().split()]


def _fragments(words: set[bytes]) -> set[bytes]:
    return {w[i:i + FRAGMENT] for w in words for i in range(max(1, len(w) - FRAGMENT + 1))}


def _typical_runs(word: bytes, typical: set[bytes]) -> Iterator[bytes]:
    """The longest parts of a word that consist of typical fragments."""
    start = end = -1
    for i in range(max(1, len(word) - FRAGMENT + 1)):
        if word[i:i + FRAGMENT] in typical:
            if i > end:
                if end > 0:
                    yield word[start:end]
                start = i
            end = min(i + FRAGMENT, len(word))
    if end > 0:
        yield word[start:end]


def _dictionary(samples: list[bytes], size: int) -> bytes:
    """A trained dictionary, or the commonest samples end to end where there are too few to train on."""
    random.Random(0).shuffle(samples)
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(w for w, _ in reversed(Counter(samples).most_common(size // FRAGMENT)))[-size:]


@dataclass
class Classifier:
    """Both dictionaries and the calibrated weights of the features of a document."""

    toxic: bytes
    ordinary: bytes
    weights: np.ndarray = field(default_factory=lambda: np.zeros(len(LEVELS) + 5))
    known: dict[bytes, int] = field(default_factory=dict, repr=False)
    compressors: list[zstandard.ZstdCompressor] = field(default_factory=list, repr=False)

    def __getstate__(self) -> tuple:
        return self.toxic, self.ordinary, self.weights

    def __setstate__(self, state: tuple) -> None:
        self.toxic, self.ordinary, self.weights = state
        self.known, self.compressors = {}, []

    def _compressor(self, content: bytes) -> zstandard.ZstdCompressor:
        settings = zstandard.ZstdCompressionParameters.from_level(
            3, source_size=64, dict_size=len(content), min_match=3, write_content_size=False)
        # Only the matches are to count, so both dictionaries serve as plain content.
        held = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        return zstandard.ZstdCompressor(compression_params=settings, dict_data=held)

    def _gain(self, window: bytes) -> int:
        if window not in self.known:
            toxic, ordinary = self.compressors
            self.known[window] = len(ordinary.compress(window + TAIL)) - len(toxic.compress(window + TAIL))
        return self.known[window]

    def gains(self, text: str) -> dict[bytes, int]:
        """For each different word, the most bytes that the toxic dictionary saves over the ordinary one in a window."""
        if not self.toxic:
            return {}
        words = set(spaced_words(text))
        if len(self.known) > REMEMBERED:
            self.known = {}
        if not self.compressors:
            self.compressors = [self._compressor(self.toxic), self._compressor(self.ordinary)]
        step = WINDOW // 2
        for w in [w for w in words if w not in self.known]:  # a word is its own window, or longer than any
            self.known[w] = max(self._gain(w[i:i + WINDOW]) for i in range(0, max(1, len(w) - step), step))
        return {w: self.known[w] for w in words}

    def features(self, text: str) -> np.ndarray:
        """Constant, largest gain, words that gain at each level, all words, and two shares of gaining words."""
        gains = np.fromiter(self.gains(text).values(), float)
        if not len(gains):
            gains = np.zeros(1)
        return np.array([1.0, gains.max(), *np.log1p((gains[:, None] >= LEVELS).sum(0)), np.log1p(len(gains)),
                         min(1.0, 20 * (gains >= 3).mean()), min(1.0, 20 * (gains >= 2).mean())])

    def score(self, text: str) -> float:
        """Calibrated probability that the text is toxic."""
        return float(1 / (1 + np.exp(-np.clip(self.features(text) @ self.weights, -500, 500))))


def _fit_weights(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method, with a small penalty that keeps separable classes finite."""
    w = np.zeros(x.shape[1])
    penalty = np.diag([1e-6, *[0.05] * (x.shape[1] - 1)])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (y - p) - penalty @ w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return w


def train(toxic: list[str], ordinary: list[str], share: float = 0.01, ratio: float = 4.0) -> Classifier:
    """Fit a classifier on texts of both classes; one of every three is kept for the calibration.

    A fragment is typical if, relative to the class sizes, `ratio` times as many toxic as ordinary texts
    have it, and if it follows many different words (for each hundred toxic texts, `share` hundred, and
    four at least): in passages that texts copy from each other it always follows the same one. With
    texts of one class only, every score is 1 or 0 accordingly; without any it is 0.
    """
    toxic, ordinary = sorted(set(toxic)), sorted(set(ordinary))
    random.Random(0).shuffle(toxic)
    random.Random(0).shuffle(ordinary)
    if not toxic or not ordinary:
        return Classifier(b"", b"", np.eye(1, len(LEVELS) + 5)[0] * (30.0 if toxic else -30.0))
    learn = lambda texts: [spaced_words(t) for i, t in enumerate(texts) if i % 3 or len(texts) < 3]
    running = learn(toxic)
    bad, good = list(map(set, running)), list(map(set, learn(ordinary)))
    in_bad = Counter(g for words in bad for g in _fragments(words))
    in_good = Counter(g for words in good for g in _fragments(words))
    telling = {g for g, n in in_bad.items() if n > 1 and n / len(bad) >= ratio * (in_good[g] + 0.5) / len(good)}
    after: dict[bytes, set[bytes]] = {g: set() for g in telling}
    for words in running:
        for before, word in zip([b"", *words], words):
            for g in telling.intersection(_fragments({word})):
                after[g].add(before)
    typical = {g for g, words in after.items() if len(words) >= max(4, share * len(bad))}
    made = Classifier(_dictionary([r for words in bad for w in sorted(words) for r in _typical_runs(w, typical)], 4096),
                      _dictionary([w for words in good for w in sorted(words)
                                   if in_good[w[:FRAGMENT]] > 2 and typical.isdisjoint(_fragments({w}))], 65536))
    held = [(t, y) for texts, y in ((toxic, 1), (ordinary, 0)) for i, t in enumerate(texts)
            if i % 3 == 0 or len(texts) < 3]
    made.weights = _fit_weights(np.array([made.features(t) for t, _ in held]), np.array([y for _, y in held]))
    return made


def train_on_labels(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Classifier:
    """Fit on at most `sample` labelled documents of each class, the same ones at every run."""
    known = labels.where("toxic in (0, 1)").select(F.col("doc_id").alias("_id"), "toxic").distinct()
    chosen = [known.where(F.col("toxic") == y).orderBy(F.xxhash64("_id"), "_id").limit(sample) for y in (0, 1)]
    own = docs.select(docs["doc_id"].alias("_id"), docs["text"])
    texts = own.join(chosen[0].union(chosen[1]), "_id").select("text", "toxic")
    rows = texts.where("text is not null").toPandas()
    return train(rows.text[rows.toxic == 1].tolist(), rows.text[rows.toxic == 0].tolist())


def score(docs: DataFrame, classifier: Classifier, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score) of every document's whole text; a null text scores as an empty one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [classifier.score(t.as_py() or "") for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.float64())], ["id", "score"])

    return docs.select(F.col(id_col).cast("long").alias("id"), text_col).mapInArrow(run, "id long, score double")


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Keep the documents that score below `threshold`, with all their columns.

    Texts are scored where they are read, so nothing is shuffled.
    """
    classifier = train_on_labels(docs, labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text"))
            yield batch.filter(pa.array([classifier.score(t.as_py() or "") < threshold for t in texts], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document, learning from four fifths of the labelled ones."""
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    found = score(docs, train_on_labels(docs, labels.where(~held_out)))
    return found.withColumnRenamed("id", "doc_id").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
