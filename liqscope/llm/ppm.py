"""Scoring text by prediction by partial matching.

A trie of byte contexts is counted over the training documents. A byte is predicted from its longest
known context; a byte that did not follow there costs an escape and is looked up one context shorter,
where the bytes of the longer context no longer count (symbol exclusion). The sum of the logarithms is
the probability of the whole text with its end.

Contexts are at most `ORDER` bytes long, and the model keeps all of them, so it grows with the corpus. It is
never in one place. The texts are dealt into blocks of a fixed size. Each block asks once for every distinct
context and byte that occur in it, and for every word, together with how often its training texts have them.
The questions go to buckets by the last `SHARED` bytes of the context. A bucket thus holds all there is to know
about its longer contexts; shorter ones are few enough for every task. The answers go back to the blocks, where
the documents add them up.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from liqscope.llm import texts

ORDER = 6
#: Bytes of context that decide the bucket. What follows shorter contexts, at most 2**24 entries, goes to every task.
SHARED = 3
#: Bytes of text in a block. Larger blocks ask less often for the same context and need more memory.
BLOCK = 3 << 24
#: Most buckets that the questions are dealt to.
BUCKETS = 8192
#: A byte that UTF-8 never uses: it stands before a text's first byte and for the end of the text.
END = 0xFF


def grams(data: np.ndarray, offsets: np.ndarray, order: int = ORDER) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of each text, and its end, behind the `order` bytes before it, as one number; and its text."""
    count = len(offsets) - 1
    lengths = np.diff(offsets)
    row = np.repeat(np.arange(count), lengths)
    spread = np.full(len(data) + count * (order + 1), END, np.uint8)
    spread[np.arange(len(data)) + row * (order + 1) + order] = data
    keys = np.zeros(len(spread) - order, np.uint64)
    for i in range(order + 1):
        keys = (keys << np.uint64(8)) | spread[i:len(spread) - order + i]
    wanted = np.ones(len(keys), bool)
    ends = offsets[1:] + np.arange(count) * (order + 1)  # predicts the end of a text; the next `order` predict padding
    wanted[(ends[:, None] + np.arange(1, order + 1)).ravel()[:-order or None]] = False
    return keys[wanted], np.repeat(np.arange(count), lengths + 1)


def tally(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values in order, and how often each occurs; sorts `keys` in place."""
    keys.sort()
    at = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[at], np.diff(np.append(at, len(keys)))


def merge(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values of several tallies in order, and their counts added up."""
    keys, n = (np.concatenate(c) for c in zip(*parts)) if parts else (np.zeros(0, np.uint64), np.zeros(0, np.int64))
    by = np.argsort(keys, kind="stable")
    keys, n = keys[by], n[by]
    at = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[at], np.add.reduceat(n, at, dtype=n.dtype) if len(at) else n


def _find(held: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Places of `wanted` in the sorted `held`, or -1."""
    if not len(held):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(held, wanted), len(held) - 1)
    return np.where(held[at] == wanted, at, -1)


@dataclass
class Level:
    """All contexts of one length and the bytes seen after them."""

    keys: np.ndarray  # context and byte, sorted
    count: np.ndarray
    contexts: np.ndarray
    log_total: np.ndarray  # occurrences and escapes of the context
    escape: np.ndarray
    log_rest: np.ndarray  # the same one context shorter, without the bytes seen here
    escape_rest: np.ndarray


class Trie:
    """Counts of each level, turned into the logarithms that scoring adds up."""

    def __init__(self, counts: list[tuple[np.ndarray, np.ndarray]]) -> None:
        """`counts`: sorted keys and their counts for contexts of 0, 1, 2 ... bytes."""
        self.levels: list[Level] = []
        below: tuple | None = None
        for keys, n in counts:
            count, n = n, 2 * n - 1  # escape method D: half a count of every new byte goes to the escape
            context = keys >> np.uint64(8)
            at = np.flatnonzero(np.concatenate([[True], context[1:] != context[:-1]])) if len(keys) else np.zeros(0, int)
            total = np.add.reduceat(n, at) if len(keys) else np.zeros(0, int)
            distinct = np.diff(np.append(at, len(keys)))
            rest, rest_distinct = np.ones(len(at)), np.zeros(len(at))
            size = len(self.levels)
            if below and len(keys):
                mask = np.uint64((1 << 8 * size) - 1)
                short = below[1][_find(below[0], keys & mask)]  # what the same byte counts one context shorter
                parent = _find(below[2], context[at] & np.uint64((1 << 8 * (size - 1)) - 1))
                rest = below[3][parent] - np.add.reduceat(short, at)
                rest_distinct = below[4][parent] - distinct
            open_ = rest_distinct > 0
            log_rest = np.log10(np.where(open_, rest + rest_distinct, 1))
            self.levels.append(Level(
                keys, count, context[at], np.log10(total + distinct).astype(np.float32),
                np.log10(distinct / (total + distinct)).astype(np.float32), log_rest.astype(np.float32),
                np.where(open_, np.log10(np.where(open_, rest_distinct, 1)) - log_rest, 0).astype(np.float32)))
            below = keys, n, context[at], total, distinct
        self.unseen = 256 - (len(counts[0][0]) if counts else 0)

    def log_probability(self, keys: np.ndarray) -> np.ndarray:
        """log10 of the probability of the last byte of each key behind the others."""
        out = np.zeros(len(keys))
        left, longer = np.arange(len(keys)), np.full(len(keys), -1)  # `longer`: context that was escaped from
        for size in range(len(self.levels) - 1, -1, -1):
            level, above = self.levels[size], self.levels[min(size + 1, len(self.levels) - 1)]
            key = keys[left] & np.uint64((1 << 8 * (size + 1)) - 1)
            found = _find(level.keys, key)
            context = _find(level.contexts, key >> np.uint64(8))
            first, after = (longer < 0) & (context >= 0), longer >= 0
            hit, miss = found >= 0, found < 0
            for some, total, escape, place in ((first, level.log_total, level.escape, context),
                                               (after, above.log_rest, above.escape_rest, longer)):
                out[left[some & hit]] += np.log10(2 * level.count[found[some & hit]] - 1) - total[place[some & hit]]
                out[left[some & miss]] += escape[place[some & miss]]
            left, longer = left[miss], context[miss]
        out[left] -= np.log10(max(1, self.unseen))
        return out


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a block, and the number of words before each text."""
    starts, ends, first = texts.word_spans(data, offsets)
    return texts.span_hashes(data, starts, ends), first


def short_contexts(docs: DataFrame, text_col: str, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Every byte behind its last `size` bytes over all texts, as sorted keys with their counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list = []
        for batch in batches:
            for _, _, data, offsets in texts.blocks(batch.column(0)):
                held = [merge([*held, tally(grams(texts.LOWER[data], offsets, size)[0])])]
        for keys, n in held:
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], ["gram", "n"])

    found = docs.select(text_col).mapInArrow(run, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).orderBy("gram").toArrow()
    return found.column("gram").to_numpy().view(np.uint64), found.column("n").to_numpy()


def _lists(keys: np.ndarray, *columns: np.ndarray, bucket: np.ndarray, buckets: int) -> list[pa.Array]:
    """The keys and the columns beside them as one list for each bucket."""
    by = np.argsort(bucket, kind="stable")
    places = pa.array(np.concatenate([[0], np.cumsum(np.bincount(bucket, minlength=buckets))]), pa.int32())
    return [pa.ListArray.from_arrays(places, pa.array(c[by])) for c in (keys.view(np.int64), *columns)]


def _flat(table: pa.Table, name: str) -> np.ndarray:
    """All values of a column of lists, end to end."""
    chunks = [c.flatten().to_numpy(zero_copy_only=False) for c in table.column(name).chunks]
    return np.concatenate(chunks) if chunks else np.zeros(0, np.int64)


def _questions(docs: pa.Table, order: int, buckets: int) -> pa.Table:
    """What a block of documents asks of each bucket: distinct grams and words with their counts in training texts."""
    found: dict[str, list] = {"gram": [], "word": []}
    for batch in docs.to_batches():
        for learn in (True, False):
            own = batch.column("text").filter(pa.compute.equal(batch.column("learn"), learn))
            for _, _, data, offsets in texts.blocks(own):
                data = texts.LOWER[data]
                for kind, keys in (("gram", grams(data, offsets, order)[0]), ("word", word_hashes(data, offsets)[0].copy())):
                    keys, n = tally(keys)
                    found[kind].append((keys, (n * learn).astype(np.int32)))
                    if len(found[kind]) > 8:  # few tallies at a time, so that a block needs little more memory than its text
                        found[kind] = [merge(found[kind])]
    (grams_, n), (words, m) = merge(found["gram"]), merge(found["word"])
    suffix = (grams_ >> np.uint64(8)) & np.uint64((1 << 8 * SHARED) - 1)
    columns = (_lists(grams_, n, bucket=(texts.mix(suffix) % np.uint64(buckets)).astype(np.int32), buckets=buckets)
               + _lists(words, m, bucket=(words % np.uint64(buckets)).astype(np.int32), buckets=buckets))
    block = np.full(buckets, docs.column("block")[0].as_py())
    return pa.Table.from_arrays([pa.array(block), pa.array(np.arange(buckets)), *columns], ["block", "bucket", "grams", "n", "words", "m"])


def _answers(asked: pa.Table, short: tuple[np.ndarray, np.ndarray], order: int) -> pa.Table:
    """Log probabilities of all grams and counts of all words that were asked of one bucket."""
    keys, n = merge([(_flat(asked, "grams").view(np.uint64), _flat(asked, "n").astype(np.int64))])
    levels = [(keys[n > 0], n[n > 0])]
    for size in range(order, SHARED, -1):
        levels.insert(0, merge([(levels[0][0] & np.uint64((1 << 8 * size) - 1), levels[0][1])]))
    least = min(SHARED - 1, order)
    levels = levels if order >= SHARED else []
    for size in range(least, -1, -1):
        levels.insert(0, merge([(short[0] & np.uint64((1 << 8 * (size + 1)) - 1), short[1])]))
    logs = Trie(levels).log_probability(keys).astype(np.float32)
    words, m = merge([(_flat(asked, "words").view(np.uint64), _flat(asked, "m").astype(np.int64))])
    same = lambda name, held, values: pa.chunked_array([
        pa.ListArray.from_arrays(pa.concat_arrays([pa.array([0], pa.int32()), pa.compute.cumulative_sum(pa.compute.list_value_length(c))]),
                                 pa.array(values[np.searchsorted(held, c.flatten().to_numpy().view(np.uint64))]))
        for c in asked.column(name).chunks])
    count = len(asked)
    return pa.Table.from_arrays(
        [asked.column("block"), asked.column("grams"), same("grams", keys, logs), asked.column("words"), same("words", words, m),
         pa.array(np.full(count, (m > 0).sum())), pa.array(np.full(count, m.sum()))],
        ["block", "grams", "logs", "words", "m", "distinct", "tokens"])


def _scores(docs: pa.Table, answers: pa.Table, ends: int, order: int) -> pa.Table:
    """Add up the answers to a block for each of its documents."""
    keys, words = _flat(answers, "grams").view(np.uint64), _flat(answers, "words").view(np.uint64)
    by, by_word = np.argsort(keys), np.argsort(words)
    keys, logs = keys[by], _flat(answers, "logs")[by].astype(float)
    words, m = words[by_word], _flat(answers, "m")[by_word]
    total = int(pa.compute.sum(answers.column("tokens")).as_py()) + ends
    floor = np.log10(total + int(pa.compute.sum(answers.column("distinct")).as_py()) + (ends > 0) + 1)
    found = []
    for batch in docs.to_batches():
        for start, stop, data, offsets in texts.blocks(batch.column("text"), max_rows=256):
            data, many = texts.LOWER[data], stop - start
            grams_, row = grams(data, offsets, order)
            pairs, n = tally((grams_ << np.uint64(8)) | row.astype(np.uint64))
            score = np.bincount((pairs & np.uint64(255)).astype(np.int64), logs[np.searchsorted(keys, pairs >> np.uint64(8))] * n, many)
            hashes, first = word_hashes(data, offsets)
            row, seen = np.repeat(np.arange(many), np.diff(first)), m[np.searchsorted(words, hashes)]
            tokens = np.diff(first) + 1
            base = np.bincount(row, np.log10(seen + 1.0), many) + np.log10(ends + 1.0) - tokens * floor
            found.append(pa.Table.from_arrays(
                [batch.column("id").slice(start, many), pa.array(tokens), pa.array(np.bincount(row, seen > 0, many).astype(int) + (ends > 0)),
                 pa.array(np.full(many, total)), pa.array(base), pa.array(score)],
                ["id", "n_tokens", "n_known", "train_tokens", "base_score", "score"]))
    return pa.concat_tables(found)


def score(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text", order: int = ORDER,
          block: int = BLOCK) -> DataFrame:
    """Score every document by the model of those for which `learn` holds, next to a word model.

    Columns: id, n_tokens (words and one end), n_known (tokens that occur in training texts), train_tokens,
    base_score (log10 probability under smoothed word counts), score (log10 probability by matching). A
    null text counts as empty, and every row has its own result, also if its id is null or repeated. Without
    training texts all bytes and all words are equally likely.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"),
                       F.coalesce(learn, F.lit(False)).alias("learn"))
    size, ends = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)), F.count_if("learn")).first()
    blocks = 1 + size // block
    buckets = min(blocks, BUCKETS)
    short = docs.sparkSession.sparkContext.broadcast(short_contexts(rows.where("learn"), "text", min(SHARED - 1, order)))
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(blocks)))
    asked = dealt.groupBy("block").applyInArrow(
        lambda t: _questions(t, order, buckets), "block long, bucket long, grams array<long>, n array<int>, words array<long>, m array<int>")
    answers = asked.groupBy("bucket").applyInArrow(
        lambda t: _answers(t, short.value, order),
        "block long, grams array<long>, logs array<float>, words array<long>, m array<long>, distinct long, tokens long")
    return dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        lambda own, found: _scores(own, found, ends, order),
        "id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document by a model of six sevenths of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = lambda c: F.crc32(F.col(c).cast("string").cast("binary")) % 7 == 2
    found = score(docs, ~held_out("doc_id"))
    return found.select(F.col("id").alias("doc_id"), held_out("id").alias("held_out"), "n_tokens", "n_known",
                        "train_tokens", "base_score", "score")
