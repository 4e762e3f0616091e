import random
import re
from collections import Counter
from fractions import Fraction
from itertools import permutations

from liqscope.llm import filter_audit

DOCS = "doc_id long, text string, source string, id int, fails int, n int, good int"
LABELS = "doc_id long, quality int, toxic int"


def made_up_documents():
    """Texts that fail every mixture of the filters, with copies, across sources that may be null or empty."""
    rng = random.Random(3)
    texts = [None, "", " ", "A", "É" * 300, "\x0b".join(f"w{i}" for i in range(200)), "a b " * 150]
    for _ in range(150):
        words = [rng.choice(["x", "Yz", f"w{rng.randrange(10 ** 6)}"]) for _ in range(rng.choice([50, 199, 200, 260]))]
        texts.append(" ".join(words) + rng.choice(["", "", " $", " é\u00a0é"]))
    texts += rng.choices(texts, k=80)
    return [(i, t, rng.choice(["a", "b", "", None]), 1, 1, 1, 1) for i, t in enumerate(texts)]


def fails(text, copies_before):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)), "E": copies_before}


def test_equals_running_the_filters_in_every_order(spark):
    docs = made_up_documents()
    rng = random.Random(4)
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1])) for i, *_ in docs if rng.random() < 0.7}
    rows = filter_audit.audit_filters(spark.createDataFrame(docs, DOCS),
                                      spark.createDataFrame([(i, *v) for i, v in labels.items()], LABELS)).collect()
    seen, parts = set(), {}
    for i, text, source, *_ in docs:
        parts.setdefault(source or "", []).append((i, fails(text or "", (text or "") in seen)))
        seen.add(text or "")
    assert len(rows) == 600 * len(parts)
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in rows}
    for part, held in parts.items():
        shares, want = Counter(), {}
        for order in map("".join, permutations("ABCDE")):
            left = held
            for step, name in enumerate(order, 1):
                out = [(i, f) for i, f in left if f[name]]
                left = [(i, f) for i, f in left if not f[name]]
                shares[name] += len(out)
                failing = sum(f[name] for _, f in held)
                only = sum(f[name] and sum(f.values()) == 1 for _, f in held)
                want[order, step] = [len(left), len(out), failing - len(out), only,
                                     sum(labels.get(i, (0, 0))[0] == 1 for i, _ in out), sum(labels.get(i, (0, 0))[1] == 1 for i, _ in out)]
        for (order, step), counts in want.items():
            assert got[part, order, step] == (*counts, shares[order[step - 1]])


def test_least_squares_gives_the_mean_over_all_orders():
    removed = [0, 4, 7, 9, 5, 8, 11, 12]
    want = [Fraction(0)] * 3
    for order in permutations(range(3)):
        before = 0
        for i in order:
            want[i] += Fraction(removed[before | 1 << i] - removed[before], 6)
            before |= 1 << i
    assert filter_audit.shapley_values(removed, 3) == want


def test_repeated_and_missing_ids(spark):
    rows = [(1, "x"), (1, "x"), (2, "x"), (None, "x"), (None, "x")]
    docs = spark.createDataFrame([(i, t, "s", 1, 1, 1, 1) for i, t in rows], DOCS)
    labels = spark.createDataFrame([(1, 1, 0), (1, 0, 1)], LABELS)
    found = {r.fails: (r.n, r.good, r.toxic) for r in filter_audit.failing_sets(docs, labels).collect()}
    assert found == {1: (4, 2, 2), 17: (1, 0, 0)}


def test_empty_tables_and_the_registered_report(spark, tmp_path):
    none = spark.createDataFrame([], LABELS)
    assert filter_audit.audit_filters(spark.createDataFrame([], DOCS), none).count() == 0
    spark.createDataFrame(made_up_documents(), DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    none.write.parquet(f"{tmp_path}/labels.parquet")
    found = filter_audit.filter_interactions(spark, str(tmp_path))
    assert found.columns == list(filter_audit.COLUMNS) and found.count() == 1800
