import corpus_pipeline
from liqscope.llm import mixing, toxicity
from tests.llm.rows import documents
from tests.llm.test_toxicity import LABELS, labelled


def test_all_stages_from_documents_to_windows(spark, tmp_path):
    rows = labelled(450, 7)
    texts = [t for t, _ in rows] + [rows[i][0] for i in range(1, 60, 3)]  # the last ones are copies of clean texts
    docs = documents(spark, texts, ["web" if i % 2 else "books" for i in range(len(texts))])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, y) for i, (_, y) in enumerate(rows)], LABELS).write.parquet(f"{tmp_path}/labels.parquet")

    kept, ids = docs, []
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns, name
        ids.append({r.doc_id for r in kept.collect()})
    clean = {i for i in range(len(texts)) if i >= 450 or not rows[i][1]}
    assert len(ids[0] ^ clean) <= 0.03 * len(texts)
    assert ids[1] == {i for i in ids[0] if i < 450} and ids[2] <= ids[1]
    mixed = {r.doc_id: r["count"] for r in kept.groupBy("doc_id").count().collect()}
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in pieces} == set(mixed)
    for doc in mixed:
        own = [r for r in pieces if r.doc_id == doc]
        assert sum(len(r.tokens) // 4 for r in own) == mixed[doc] * own[0].doc_tokens


def test_columns_named_like_the_stages_own(spark):
    docs = documents(spark, ["a b", "c d e"]).selectExpr("*", "1 as toxic", "2 as _id", "3 as copies", "4 as id", "5 as _copies", "6 as row")
    labels = spark.createDataFrame([(0, 1, 0), (1, 1, 0)], LABELS)
    assert toxicity.drop_toxic(docs, labels).collect() == docs.collect()
    copies = spark.createDataFrame([(0, 2), (1, 0)], "id long, copies int")
    assert mixing.repeat_rows(docs, copies).collect() == docs.limit(1).collect() * 2
