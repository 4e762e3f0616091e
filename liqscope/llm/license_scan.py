"""Licence wordings in texts: winnowed fingerprints find candidates, banded alignment measures them.

Templates are cut into runs of three words; of each few runs that follow each other the one with the
smallest hash is kept in an inverted index. All runs of a text are looked up there. Hits of a template
that lie on nearly the same diagonal make a candidate, which is aligned with the template word by word
inside a narrow band.

Words are letters and digits only, in lower case, so that line breaks, comment signs and punctuation do
not matter. Numbers of a short template must all match, as they tell versions apart; whole licences differ by
their wording, and copies of them by addresses and the numbering of sections.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liqscope.llm import texts
from liqscope.llm.license_texts import LICENSES

RUN = 3
#: Of this many runs in a row at least one is in the index.
WINNOW = 4
#: Share of a template's words that a match must have.
COVERAGE = 0.8
MATCH, GAP = 4, 1
#: Words from which on a template is a whole licence.
LONG = 150
#: Every ASCII byte that is neither a letter nor a digit.
BETWEEN = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


@dataclass
class Template:
    name: str
    words: np.ndarray
    numbers: np.ndarray  # which words are numbers
    indexed: int  # runs in the index


@dataclass
class Match:
    template: Template
    score: int
    matched: int
    first: int  # first and last word of the text that match
    last: int

    @property
    def coverage(self) -> float:
        return self.matched / len(self.template.words)


def winnow(hashes: np.ndarray, window: int = WINNOW) -> np.ndarray:
    """Places of the smallest hash of each window; the last one of equals."""
    n = max(1, len(hashes) - window + 1)
    return np.unique([i + len(part) - 1 - int(part[::-1].argmin())
                      for i in range(n) if len(part := hashes[i:i + window])]).astype(np.int64)


def _words(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of one text, and which are numbers."""
    data = texts.LOWER[np.frombuffer(text.encode(), np.uint8)]
    starts, ends, _ = texts.word_spans(data, np.array([0, len(data)]), BETWEEN)
    numbers = [bytes(data[s:e]).isdigit() for s, e in zip(starts, ends)]
    return texts.span_hashes(data, starts, ends), np.array(numbers, bool)


class Index:
    """The inverted index of the templates: run hash, template and place of the run in it."""

    def __init__(self, templates: dict[str, str]) -> None:
        self.templates: list[Template] = []
        entries = []
        for name, text in templates.items():
            words, numbers = _words(text)
            if not len(words):
                continue
            runs, _ = texts.run_hashes(words, np.array([0, len(words)]), RUN)
            places = winnow(runs)
            entries += [(int(runs[p]), len(self.templates), int(p)) for p in places]
            self.templates.append(Template(name, words, numbers & (len(words) < LONG), len(places)))
        entries.sort()
        self.runs = np.array([e[0] for e in entries], np.uint64)
        self.owner, self.place = (np.array([e[i] for e in entries], np.int64) for i in (1, 2))

    def candidates(self, runs: np.ndarray) -> Iterator[tuple[Template, int, int]]:
        """(template, lowest and highest word of the text at which it may begin) from the runs of a text."""
        low, high = (np.searchsorted(self.runs, runs, side) for side in ("left", "right"))
        at = np.repeat(np.arange(len(runs)), high - low)
        entry = np.arange(len(at)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + low[at]
        begins, owner = at - self.place[entry], self.owner[entry]
        for number in np.unique(owner):
            template = self.templates[number]
            band = len(template.words) // 4 + 1
            own = np.sort(begins[owner == number])
            i = 0
            while i < len(own):
                stop = int(np.searchsorted(own, own[i] + band, "right"))
                if 8 * (stop - i) >= template.indexed:
                    yield template, int(own[i]), int(own[stop - 1])
                i = stop


def align(template: Template, words: np.ndarray, low: int, high: int) -> Match | None:
    """The best alignment of a whole template that begins near the words `low` to `high` of a text."""
    band = len(template.words) // 8 + 1
    start, width = low - band, high - low + 2 * band + 1
    size = len(template.words)
    same = np.zeros((size, width), bool)
    for i in range(size):
        first, last = max(start + i, 0), min(start + i + width, len(words))
        if first < last:
            same[i, first - start - i:last - start - i] = words[first:last] == template.words[i]
    slope = GAP * np.arange(width, dtype=np.int32)
    scores = np.zeros((size + 1, width), np.int32)
    for i in range(size):
        skipped = np.append(scores[i, 1:], scores[i, -1] - size * MATCH) - GAP  # the text lacks this word
        best = np.maximum(np.where(same[i], scores[i] + MATCH, scores[i] - 2 * GAP), skipped)
        scores[i + 1] = np.maximum.accumulate(best + slope) - slope  # words that only the text has
    j, i = int(scores[-1].argmax()), size
    hits = []
    while i:
        here = scores[i, j]
        if same[i - 1, j] and here == scores[i - 1, j] + MATCH:
            hits.append((i - 1, start + i - 1 + j))
            i -= 1
        elif here == scores[i - 1, j] - 2 * GAP:
            i -= 1
        elif j + 1 < width and here == scores[i - 1, j + 1] - GAP:
            i, j = i - 1, j + 1
        elif j:
            j -= 1
        else:
            i -= 1
    if not hits:
        return None
    found = np.zeros(size, bool)
    found[[h[0] for h in hits]] = True
    if (template.numbers & ~found).any():
        return None
    return Match(template, int(scores[-1].max()), len(hits), hits[-1][1], hits[0][1])


def find(index: Index, words: np.ndarray, runs: np.ndarray, least: float = COVERAGE) -> list[Match]:
    """Matches in a text in order; where several templates claim the same words, the best alignment stays."""
    found = [m for c in index.candidates(runs) if (m := align(c[0], words, *c[1:])) and m.coverage >= least]
    taken, kept = np.zeros(len(words), bool), []
    for match in sorted(found, key=lambda m: (-m.score, m.first, m.template.name)):
        if not taken[match.first:match.last + 1].any():
            taken[match.first:match.last + 1] = True
            kept.append(match)
    return sorted(kept, key=lambda m: m.first)


def scan(docs: DataFrame, templates: dict[str, str] | None = None, id_col: str = "doc_id", text_col: str = "text",
         least: float = COVERAGE) -> DataFrame:
    """One row for each licence wording found in a whole text.

    Columns: id, license, coverage (share of the template's words that match), matched_words,
    template_words, start and stop (code points of the text; `stop` is the one after the match). Texts
    without a match, null texts among them, give no row; rows that repeat a document are scanned again.
    """
    index = Index(LICENSES if templates is None else templates)
    names = ["id", "license", "coverage", "matched_words", "template_words", "start", "stop"]

    def matches(ids: pa.Array, column: pa.Array) -> Iterator[tuple]:
        for first_row, _, data, offsets in texts.blocks(column):
            low = texts.LOWER[data]
            starts, ends, first = texts.word_spans(low, offsets, BETWEEN)
            words = texts.span_hashes(low, starts, ends)
            runs, before = texts.run_hashes(words, first, RUN)
            hit = np.flatnonzero(np.isin(runs, index.runs))
            for row in np.unique(np.searchsorted(before, hit, "right") - 1):
                own = slice(first[row], first[row + 1])
                head = np.cumsum((data[offsets[row]:offsets[row + 1]] & 0xC0) != 0x80)  # code points up to each byte
                for m in find(index, words[own], runs[before[row]:before[row + 1]], least):
                    start, stop = starts[own][m.first] - offsets[row], ends[own][m.last] - offsets[row]
                    yield (ids[first_row + int(row)].as_py(), m.template.name, m.coverage, m.matched,
                           len(m.template.words), int(head[start]) - 1, int(head[stop - 1]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if found := list(matches(batch.column(0), batch.column(1))):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*found), [pa.int64(), pa.string(), pa.float64(), *[pa.int64()] * 4])],
                    names)

    return docs.select(F.col(id_col).cast("long").alias("id"), text_col).mapInArrow(
        run, "id long, license string, coverage double, matched_words long, template_words long, start long, stop long")


def license_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents hold licence wordings, and how much of each wording."""
    return scan(spark.read.parquet(f"{folder}/documents.parquet")).withColumnRenamed("id", "doc_id")
