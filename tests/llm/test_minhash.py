import hashlib
import random

import pytest

from liqscope.llm import minhash
from tests.llm.rows import DOCS, documents, sentence


def jaccard(a, b):
    a, b = ({" ".join(w[i:i + 5]) for i in range(len(w) - 4)} for w in (a.split(), b.split()))
    return len(a & b) / len(a | b)


@pytest.mark.parametrize("words", [40, 1500])
def test_likeness_estimates_jaccard_similarity(words):
    rng = random.Random(1)
    errors = []
    for share in (0, 0.3, 0.6, 0.9) * 25:
        text = sentence(rng, words).split()
        cut = int(words * share)
        pair = " ".join(text), " ".join(text[:cut] + sentence(rng, words - cut).split())
        marks = minhash.fingerprint_texts(list(pair))
        errors.append(minhash.likeness(marks[0], marks[1]) - jaccard(*pair))
    assert abs(sum(errors) / len(errors)) < 0.02 and max(map(abs, errors)) < 0.25


@pytest.mark.parametrize("parts", [1, 3, 40])
def test_documents_are_compared_with_the_next_one(spark, parts):
    rng = random.Random(2)
    texts = [None, "", "é", "one two"] + [sentence(rng, rng.randint(1, 80)) for _ in range(150)]
    docs = documents(spark, texts)
    found = {r.doc_id: r for r in minhash.compare_with_next(docs, parts).collect()}
    marks = minhash.fingerprint_texts([t or "" for t in texts])
    for i, text in enumerate(texts):
        text, after = text or "", texts[(i + 1) % len(texts)] or ""
        edited = text[:len(text) - len(text) // 4] + after[:len(text) // 4]
        assert found[i].n_chars == len(text)
        assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert found[i].fingerprint == bytes(marks[i]).hex()
        assert found[i].near_next == pytest.approx(minhash.likeness(marks[i], marks[(i + 1) % len(texts)]))
    assert len(found) == len(texts)


def test_one_document_and_empty_table(spark):
    row = minhash.compare_with_next(documents(spark, ["a b c d e f"])).collect()
    assert len(row) == 1 and row[0].near_next == 1
    assert minhash.compare_with_next(spark.createDataFrame([], DOCS)).count() == 0


def test_documents_without_an_id_are_compared_too(spark):
    some = [(None, "first text"), (None, "second text"), (3, "third text"), (7, "fourth text")]
    for rows in (some, some[:2], some[:1]):
        found = minhash.compare_with_next(spark.createDataFrame(rows, "doc_id long, text string"), 2).collect()
        assert sorted((r.doc_id or 0, r.n_chars) for r in found) == sorted((i or 0, len(t)) for i, t in rows)
