import math
import random
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from liqscope.llm import ppm
from tests.llm.rows import DOCS, documents, sentence


def plain_ppm(training, text, order):
    """log10 probability of a text and its end by the textbook recursion, one byte at a time."""
    seen = {}
    split = lambda t: [256] * order + list((t or "").encode().lower()) + [256]
    for t in training:
        s = split(t)
        for i in range(order, len(s)):
            for k in range(order + 1):
                seen.setdefault(tuple(s[i - k:i]), Counter())[s[i]] += 1
    total, s = 0.0, split(text)
    for i in range(order, len(s)):
        excluded = set()
        for k in range(order, -1, -1):
            after = seen.get(tuple(s[i - k:i]))
            if not after:
                continue
            left = {b: 2 * n - 1 for b, n in after.items() if b not in excluded}
            if not left:
                continue
            whole = sum(left.values()) + len(left)
            if s[i] in left:
                total += math.log10(left[s[i]] / whole)
                break
            total += math.log10(len(left) / whole)
            excluded |= set(left)
        else:
            total -= math.log10(256 - len(excluded))
    return total


def scored(spark, texts, training, **options):
    """Scores of `texts` by their number, by a model of `training` alone."""
    docs = documents(spark, [*texts, *training])
    rows = ppm.score(docs, F.col("doc_id") >= len(texts), **options).collect()
    assert len(rows) == len(texts) + len(training)
    return {r.id: r for r in rows}


@pytest.mark.parametrize("order, block", [(1, 1 << 26), (3, 1 << 26), (3, 500), (6, 2000)])
def test_scores_equal_the_plain_recursion(spark, order, block):
    rng = random.Random(1)
    training = [sentence(rng, 20) for _ in range(40)] + ["", None, "Été été"]
    texts = [sentence(rng, 15) for _ in range(30)] + ["", None, "ÉTÉ x\0y", "q" * 300, training[0]]
    rows = scored(spark, texts, training, order=order, block=block)
    tokens_of = lambda t: (t or "").encode().lower().decode().split()  # only A-Z change
    counts = Counter(w for t in training for w in tokens_of(t))
    counts["</end>"] = len(training)
    total = sum(counts.values())
    for i, text in enumerate(texts):
        tokens = tokens_of(text) + ["</end>"]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens)
        assert (rows[i].n_tokens, rows[i].n_known) == (len(tokens), sum(w in counts for w in tokens))
        assert rows[i].train_tokens == total
        assert rows[i].base_score == pytest.approx(base)
        assert rows[i].score == pytest.approx(plain_ppm(training, text, order), rel=1e-4, abs=1e-4)


def test_familiar_text_is_likelier(spark):
    rng = random.Random(2)
    words = sentence(rng, 60).split()
    make = lambda: " ".join(rng.choices(words, k=80))
    texts = [make(), sentence(rng, 80)]
    rows = scored(spark, texts, [make() for _ in range(60)])
    assert rows[0].score / len(texts[0]) > rows[1].score / len(texts[1]) + 0.1


def test_missing_and_repeated_ids_keep_their_rows(spark):
    docs = spark.createDataFrame([(1, "ab", 7), (1, "ab c", 7), (None, "ab", 7), (None, None, 7)], "doc_id long, text string, learn int")
    rows = ppm.score(docs, F.col("doc_id") == 1).collect()
    assert sorted((r.id or 0, r.n_tokens, r.n_known) for r in rows) == [(0, 1, 1), (0, 2, 2), (1, 2, 2), (1, 3, 3)]


def test_empty_tables(spark):
    assert ppm.score(spark.createDataFrame([], DOCS), F.lit(True)).count() == 0
    row = scored(spark, ["ab"], [])[0]
    assert (row.n_known, row.train_tokens) == (0, 0) and row.score == pytest.approx(-3 * math.log10(256))


def test_registered_report_scores_every_document(spark, tmp_path):
    rng = random.Random(5)
    documents(spark, [sentence(rng, 30) for _ in range(60)]).write.parquet(f"{tmp_path}/documents.parquet")
    rows = ppm.document_likelihood(spark, str(tmp_path)).collect()
    assert {r.doc_id: r.held_out for r in rows} == {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in range(60)}
    assert {r.train_tokens for r in rows} == {31 * sum(not r.held_out for r in rows)}
