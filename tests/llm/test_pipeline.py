import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_clean_documents_once(spark, tmp_path, make_docs, words):
    clean = [words(100 + i, i) for i in range(30)]
    item = words(40, 500)
    # The password is made up for the test.
    docs = make_docs([*clean, clean[3], "too short", f"{clean[4][:300]} {item}", words(80, 77) + " password=abcdef123456", None])
    docs.write.parquet(os.path.join(tmp_path, "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id int, text string").write.parquet(os.path.join(tmp_path, "benchmark.parquet"))
    rows = {r["doc_id"]: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(rows) == {*range(30), 33}
    assert rows[33]["text"].endswith(" [SECRET]") and rows[33]["n_chars"] == len(rows[33]["text"])
    assert all(r["token_ids"] for r in rows.values())


def test_rows_without_or_with_the_same_doc_id_are_judged_by_themselves(spark, tmp_path, make_docs, words):
    spark.createDataFrame([(1, words(40, 500))], "item_id int, text string").write.parquet(os.path.join(tmp_path, "benchmark.parquet"))
    texts = [words(100 + i, i) for i in range(4)]
    docs = make_docs([*texts, texts[0], texts[1], "too short"])
    # Rows 0 and 4 are copies with one doc_id, 1 and 5 copies of which one has none, 2 has none, 3 and 6 share theirs.
    ids = F.expr("case doc_id when 4 then 0 when 5 then null when 2 then null when 6 then 3 else doc_id end")
    docs = docs.withColumn("doc_id", ids)
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
    assert sorted((r["text"], r["doc_id"]) for r in docs.collect()) == sorted(zip(texts, [0, 1, None, 3]))


def test_all_but_the_last_stage_keep_the_columns(spark, tmp_path, make_docs):
    docs = make_docs(["a b c"]).limit(0).withColumn("secrets", F.lit(1)).drop("n_chars")
    spark.createDataFrame([], "item_id int, text string").write.parquet(os.path.join(tmp_path, "benchmark.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).columns == docs.columns
    assert corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).count() == 0


def test_rows_that_repeat_as_a_whole_stay_once(spark, make_docs, words):
    docs = make_docs([words(100, 1), words(100, 2), None])
    kept = corpus_pipeline.drop_near_duplicates(spark, docs.union(docs).union(docs.where("doc_id = 1")), "")
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 1, 2]


def test_very_long_and_odd_texts_pass_all_stages(spark, tmp_path, make_docs, odd_texts, words):
    long = " ".join(words(20_000, k) for k in range(5))
    spark.createDataFrame([(1, words(40, 500)), (None, None)], "item_id int, text string").write.parquet(os.path.join(tmp_path, "benchmark.parquet"))
    docs = make_docs([*odd_texts, long, words(100, 9)])
    for _, stage in corpus_pipeline.STAGES[1:-1]:
        assert {8, 9} <= {r["doc_id"] for r in stage(spark, docs, str(tmp_path)).select("doc_id").collect()}
