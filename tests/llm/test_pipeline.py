"""The corpus pipeline on documents made up for the test, written stage by stage."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_clean_documents_and_their_columns(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        counts.append(docs.count())
        assert docs.columns == (columns if number < 4 else ["doc_id", "token_ids"])
    assert counts == sorted(counts, reverse=True)
    assert counts[1] == counts[0] and counts[-1] > 0.7 * counts[0]


def test_repeated_rows_and_ids_neither_multiply_nor_replace_each_other(spark, tmp_path):
    def words(name, count=30):
        return " ".join(f"{name}{i}" for i in range(count))

    rows = [(1, words("a")), (1, words("a")), (1, words("b")), (2, words("a")), (None, words("c")), (None, words("c"))]
    docs = spark.createDataFrame([(i, text, len(text)) for i, text in rows], "doc_id long, text string, n_chars long")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, words("c")), (1, words("a")), (1, words("b"))]

    rows = [(1, words("a")), (2, words("a") + " x"), (2, words("a") + " x"), (2, words("d")), (3, words("a"))]
    docs = spark.createDataFrame([(i, text, len(text)) for i, text in rows], "doc_id long, text string, n_chars long")
    cut = corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()
    assert sorted(map(tuple, cut)) == sorted([(1, words("a"), len(words("a"))), (2, "x", 1), (2, "x", 1), (2, words("d"), len(words("d")))])

    spark.createDataFrame([(1, words("a"))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path)).collect()
    assert [(r.doc_id, r.text) for r in clean] == [(2, words("d"))]


def test_stages_keep_columns_of_any_name(spark, data_root, tmp_path):
    """Columns named like those that stages use inside, and none for the number of characters."""
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").drop("n_chars")
    names = ["key", "row", "changed", "score", "lang_pred", "component_id", "factors", "a.b"]
    named = docs.withColumns({name: F.concat(F.lit(name), "doc_id") for name in names})
    for name, stage in corpus_pipeline.STAGES[:4]:
        kept = stage(spark, named, f"{data_root}/sf0.001")
        assert kept.columns == named.columns, name
        rows = kept.collect()
        assert rows and all(row[name] == f"{name}{row.doc_id}" for row in rows for name in names)
