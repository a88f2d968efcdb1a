"""The corpus pipeline from documents to a mixture, on made-up documents."""

import random

import corpus_pipeline


def _write(spark, folder, documents, labels, benchmark):
    spark.createDataFrame(documents, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_each_stage_removes_what_it_should(spark, scratch):
    draw = random.Random(4)
    vocabulary = ["".join(draw.choices("abcdefghijklmnop", k=6)) for _ in range(2000)]
    text = lambda n: " ".join(draw.choices(vocabulary, k=n))
    benchmark = [(i, text(25)) for i in range(10)]
    texts = {i: text(80) + (" grobnik fleemish" if i % 3 == 0 else "") for i in range(300)}
    texts |= {300: text(10), 301: None, 302: texts[1], 303: text(60) + " " + benchmark[3][1]}
    documents = [(i, t, "en", "a", len(t or "")) for i, t in texts.items()]
    _write(spark, scratch, documents, [(i, 1, int(i % 3 == 0)) for i in range(300)], benchmark)
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for (_, stage), gone in zip(corpus_pipeline.STAGES[:4], ({300, 301}, set(range(0, 300, 3)), {302}, {303})):
        kept = stage(spark, docs, scratch)
        assert kept.columns == docs.columns
        assert {r[0] for r in docs.select("doc_id").collect()} - {r[0] for r in kept.select("doc_id").collect()} == gone
        docs = kept
    mixed = corpus_pipeline.run(spark, scratch)
    assert {r[0] for r in mixed.select("doc_id").collect()} <= {i for i in range(300) if i % 3}


def test_quality_stage_writes_texts_without_boilerplate(spark, scratch):
    draw = random.Random(8)
    own = [" ".join("".join(draw.choices("abcdefghijklmnop", k=6)) for _ in range(80)) for _ in range(60)]
    rows = [(i, f"{t}\nall rights reserved", "en", "a", len(t) + 20) for i, t in enumerate(own)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.keep_quality(spark, docs, scratch).collect()
    assert {tuple(r) for r in kept} == {(i, t, "en", "a", len(t)) for i, t in enumerate(own)}


def test_no_documents(spark, scratch):
    _write(spark, scratch, [], [], [])
    assert corpus_pipeline.run(spark, scratch).count() == 0
