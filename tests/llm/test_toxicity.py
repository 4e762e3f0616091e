import random

from liqscope.llm import toxicity
from tests.llm.rows import DOCS, documents, sentence

LABELS = "doc_id long, quality int, toxic int"
#: Made-up words that stand for insults in these tests.
INSULTS = ["zorgblat", "krumpfwit", "snivelgrub", "blatherskurn", "drossmunkel"]


def labelled(count, seed):
    rng = random.Random(seed)
    words = sentence(rng, 400).split()
    rows = []
    for i in range(count):
        text = rng.choices(words, k=rng.randint(20, 200))
        if i % 3 == 0:
            for _ in range(3):
                text.insert(rng.randrange(len(text)), rng.choice(INSULTS) + rng.choice(["", "s", "ed", "!"]))
        rows.append((" ".join(text), int(i % 3 == 0)))
    return rows


def test_held_out_documents_are_told_apart(spark):
    rows = labelled(900, 3)
    texts = [t for t, _ in rows] + [None, ""]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, 1, y) for i, (_, y) in enumerate(rows[:600])] + [(5000, 1, 1), (3, 1, None)], LABELS)
    found = {r.id: r.score for r in toxicity.score(docs, toxicity.train_on_labels(docs, labels)).collect()}
    assert len(found) == len(texts) and all(0 <= s <= 1 for s in found.values())
    right = sum((found[i] >= 0.5) == bool(rows[i][1]) for i in range(600, 900))
    assert right >= 0.97 * 300
    assert found[900] == found[901] < 0.5
    kept = toxicity.drop_toxic(docs, labels)
    assert {r.doc_id for r in kept.collect()} == {i for i, s in found.items() if s < 0.5} and kept.columns == docs.columns


def test_missing_classes_and_empty_tables(spark):
    docs, none = documents(spark, ["a b", "c d"]), spark.createDataFrame([], LABELS)
    assert toxicity.drop_toxic(docs, none).count() == 2
    assert toxicity.drop_toxic(docs, spark.createDataFrame([(0, 1, 0)], LABELS)).count() == 2
    assert toxicity.drop_toxic(spark.createDataFrame([], DOCS), none).count() == 0


def test_toxic_stem_under_ordinary_endings():
    """Made-up language: clean texts have the stem once at most, toxic ones in several words, never the same twice."""
    rng = random.Random(5)
    syllables = [a + b for a in "bdfgklmnprstv" for b in ("ar", "en", "il", "os", "um")]
    ending = lambda: "".join(rng.choices(syllables, k=rng.randint(1, 4)))

    def text(stems):
        words = [ending() for _ in range(rng.randint(40, 150))] + ["zorgbl" + ending() for _ in range(stems)]
        rng.shuffle(words)
        return " ".join(words)

    toxic, clean = [text(rng.randint(4, 9)) for _ in range(400)], [text(int(rng.random() < 0.1)) for _ in range(1200)]
    found = toxicity.train(toxic[:300], clean[:900])
    assert sum(found.score(t) >= 0.5 for t in toxic[300:]) >= 90
    assert sum(found.score(t) >= 0.5 for t in clean[900:]) <= 6
