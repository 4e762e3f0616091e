"""Sum-of-squares packing: documents into windows of a fixed number of tokens, with no padding to speak of.

A level array counts the partly filled windows at each fill level. Every piece goes to the level that
leaves the sum of squared counts smallest, which keeps gaps of all sizes at hand, so that most documents
stay whole. Only documents longer than a window are cut, and those that fill the gaps left at the end.

Tasks pack their own documents as they read them: nothing is shuffled, and a task holds at most
`max_open` partly filled windows.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW = 2048
END_OF_DOCUMENT = 1

Piece = tuple[int, int, int, bytes]  # document id, start, tokens of the document, ids as little-endian uint32


#: How byte-level BPE cuts a text before merging: contractions, words, numbers and signs, each with a space before it.
CUT = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _byte_signs() -> dict[str, int]:
    """The printable signs that stand for bytes in a byte-level vocabulary: themselves, or U+0100 and on in order."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class Encoder:
    """Token ids of whole texts under a byte-level BPE vocabulary in the format of `tokenizers`.

    The merges run in `tiktoken`, which needs a fraction of the time for the same ids. It knows tokens by the
    order in which they were merged, so `ids` gives the vocabulary's own numbers.
    """

    def __init__(self, path: str) -> None:
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        held = json.loads(self.tokenizer.to_str())
        cut, model = held["pre_tokenizer"], held["model"]
        if held["normalizer"] or model["type"] != "BPE" or cut["type"] != "ByteLevel" or not cut["use_regex"] or cut["add_prefix_space"]:
            raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
        signs = _byte_signs()
        token = lambda text: bytes(map(signs.__getitem__, text))
        merged = [a + b for a, b in (m.split(" ") if isinstance(m, str) else m for m in model["merges"])]
        order = list(dict.fromkeys([*signs, *merged]))
        special = {t["content"]: len(order) + i for i, t in enumerate(held["added_tokens"])}
        self.fast = tiktoken.Encoding("byte-level", pat_str=CUT, mergeable_ranks={token(t): i for i, t in enumerate(order)},
                                      special_tokens=special)
        self.ids = np.array([*(model["vocab"][t] for t in order), *(t["id"] for t in held["added_tokens"])], "<u4")

    def __call__(self, text: str) -> bytes:
        return self.ids[self.fast.encode_to_numpy(text, allowed_special="all")].tobytes()


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    return Encoder(path)


class Packer:
    """Windows of `size` tokens that are being filled; each call returns the windows that became full."""

    def __init__(self, size: int = WINDOW, max_open: int = 16384) -> None:
        self.size, self.max_open = size, max_open
        self.levels = np.zeros(size + 1, np.int64)  # partly filled windows at each fill level
        self.open: list[list[list[Piece]]] = [[] for _ in range(size)]

    def _best_level(self, length: int) -> int:
        """The fill level (0: a new window) from which adding `length` keeps the squares smallest."""
        n = self.levels
        before, after = n[:self.size - length + 1], n[length:]
        change = after - before + 1  # half the change of the sum of squares
        change[0] = n[length]  # a new window leaves no level
        change[-1] = -before[-1]  # a full window joins none
        usable = before > 0
        usable[0] = True
        cost = np.where(usable, change, np.iinfo(np.int64).max)
        return len(cost) - 1 - int(cost[::-1].argmin())  # of equals, the fullest window

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        doc, start, total, ids = piece
        step = 4 * self.size
        while len(ids) >= step:
            yield [(doc, start, total, ids[:step])]
            start, ids = start + self.size, ids[step:]
        if not ids:
            return
        length = len(ids) // 4
        level = self._best_level(length)
        window = self.open[level].pop() if level else []
        self.levels[level] -= bool(level)
        window.append((doc, start, total, ids))
        if level + length == self.size:
            yield window
            return
        self.open[level + length].append(window)
        self.levels[level + length] += 1
        if self.levels.sum() > self.max_open:
            yield from self.close_gaps()

    def close_gaps(self) -> Iterator[list[Piece]]:
        """Fill the fullest windows with the pieces of the emptiest, cutting where needed; one may stay open."""
        windows = [w for level in self.open for w in level]  # emptiest first
        self.open, self.levels[:] = [[] for _ in range(self.size)], 0
        low, high = 0, len(windows) - 1
        while high > low:
            room = self.size - sum(len(p[3]) for p in windows[high]) // 4
            while room and low < high:
                doc, start, total, ids = windows[low].pop()
                keep = max(0, len(ids) // 4 - room)  # the end of a piece moves, its beginning stays
                windows[high].append((doc, start + keep, total, ids[4 * keep:]))
                room -= len(ids) // 4 - keep
                if keep:
                    windows[low].append((doc, start, total, ids[:4 * keep]))
                low += not windows[low]
            if room:
                break
            yield windows[high]
            high -= 1
        if low <= high and windows[high]:
            fill = sum(len(p[3]) for p in windows[high]) // 4
            self.open[fill].append(windows[high])
            self.levels[fill] = 1

    def finish(self) -> Iterator[list[Piece]]:
        """Close all gaps; what is left over makes windows whose lengths are powers of two."""
        yield from self.close_gaps()
        rest = [p for level in self.open for w in level for p in w]
        self.open, self.levels[:] = [[] for _ in range(self.size)], 0
        left = sum(len(p[3]) for p in rest) // 4
        while left:
            room = 1 << (left.bit_length() - 1)
            left, window = left - room, []
            while room:
                doc, start, total, ids = rest.pop()
                part = ids[:4 * room]
                window.append((doc, start, total, part))
                room -= len(part) // 4
                if len(part) < len(ids):
                    rest.append((doc, start + len(part) // 4, total, ids[len(part):]))
            yield window


def pack(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", size: int = WINDOW,
         max_open: int = 16384) -> DataFrame:
    """Pack all documents; one row for each piece of a document in a window.

    Columns: doc_id, start (ids of the document before the piece), doc_tokens (with the closing id),
    sequence_id, offset (place in the window), tokens (little-endian uint32 ids). Every id of every
    document stands in exactly one piece. A null or empty text gives only the closing id; rows that
    repeat a document are packed again. Windows are full, but for a few at the end of each task, whose
    lengths are powers of two.
    """
    names = ["doc_id", "start", "doc_tokens", "sequence_id", "offset", "tokens"]
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()

    def rows(windows: Iterable[list[Piece]], number: list[int]) -> Iterator[tuple]:
        for window in windows:
            offset = 0
            for doc, start, total, ids in window:
                yield doc, start, total, number[0], offset, ids
                offset += len(ids) // 4
            number[0] += 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer = encoder(tokenizer), Packer(size, max_open)
        number, out = [TaskContext.get().partitionId() << 40], []
        batch_of = lambda: pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*out), [pa.int64()] * 5 + [pa.binary()])], names)
        for batch in batches:
            for doc, text in zip(*batch.columns):
                ids = encode(text.as_py() or "") + end
                out.extend(rows(packer.add((doc.as_py(), 0, len(ids) // 4, ids)), number))
                if len(out) >= 1024:
                    yield batch_of()
                    out = []
        out.extend(rows(packer.finish(), number))
        if out:
            yield batch_of()

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(
        run, "doc_id long, start long, doc_tokens long, sequence_id long, offset long, tokens binary")


def packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None, size: int = WINDOW) -> DataFrame:
    """Where every piece of every document stands, with a checksum of its ids.

    `tokenizer` defaults to the 50k byte-level vocabulary in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    found = pack(spark.read.parquet(f"{folder}/documents.parquet"), path, size=size)
    return found.select("doc_id", "start", (F.octet_length("tokens") / 4).cast("long").alias("length"),
                        F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
