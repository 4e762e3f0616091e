import os
import random
from collections import defaultdict

import numpy as np
import pytest

from liqscope.llm import packing
from tests.llm.rows import DOCS, documents, sentence


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def odd_texts():
    rng = random.Random(8)
    signs = [" ", "  ", "\n", " \n", "\n ", "\t", " ", "\x85", "　", "a", "It's", "été", "中文", "12", "!?", "\0", "🙂",
             "<|endoftext|>", "'ll"]
    return ["", None, " ", "a ", " a", "x" * 9000] + ["".join(rng.choices(signs, k=rng.randint(1, 30))) for _ in range(2000)]


def test_ids_equal_the_plain_tokenizer(vocabulary):
    encode = packing.encoder(vocabulary)
    for text in odd_texts():
        assert encode(text or "") == np.array(encode.tokenizer.encode(text or "", add_special_tokens=False).ids, "<u4").tobytes()


@pytest.mark.parametrize("sign", ["x", " ", "\n", "é", "-", "7", "a b"])
def test_very_long_runs_are_encoded(vocabulary, sign):
    encode = packing.encoder(vocabulary)
    text = sign * 300_000
    assert encode(text) == np.array(encode.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_every_id_lies_in_one_piece_without_padding(spark, vocabulary):
    rng = random.Random(9)
    texts = odd_texts() + [sentence(rng, int(rng.expovariate(1 / 250))) for _ in range(1500)]
    rows = packing.pack(documents(spark, texts), vocabulary, max_open=200).collect()
    pieces, windows = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append((r.start, bytes(r.tokens)))
        windows[r.sequence_id].append((r.offset, len(r.tokens) // 4))
    encode = packing.encoder(vocabulary)
    end = np.array([1], "<u4").tobytes()
    for i, text in enumerate(texts):
        at = 0
        for start, ids in sorted(pieces[i]):
            assert start == at
            at += len(ids) // 4
        assert b"".join(ids for _, ids in sorted(pieces[i])) == encode(text or "") + end
    for parts in windows.values():
        fill = 0
        for offset, length in sorted(parts):
            assert offset == fill and length > 0
            fill += length
        assert fill == 2048 or fill & (fill - 1) == 0 and fill < 2048


def test_most_documents_stay_whole():
    rng = random.Random(4)
    packer, windows = packing.Packer(2048), []
    for i in range(20000):
        n = rng.randint(1, 2048)
        windows += packer.add((i, 0, n, bytes(4 * n)))
    windows += packer.finish()
    cuts = sum(len(w) for w in windows) - 20000
    assert cuts < 0.35 * len(windows)  # laying all ids end to end would cut once a window


def test_empty_table(spark, vocabulary):
    assert packing.pack(spark.createDataFrame([], DOCS), vocabulary).count() == 0
