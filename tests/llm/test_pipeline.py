"""The corpus pipeline on a small table with planted cases."""

import corpus_pipeline as C


def test_each_stage_takes_effect(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    extra = docs.filter("doc_id < 30").withColumn("text", docs.text.substr(1, 3000))
    docs = docs.filter("doc_id >= 30").unionByName(extra).unionByName(extra)
    total, kept = docs.count(), {}
    for name, stage in C.STAGES[:-1]:
        before, docs = docs, C.materialize(stage(spark, docs, folder), "stage")
        assert docs.columns == before.columns
        kept[name] = docs.count()
    assert total > kept["quality"] > 0.7 * total
    assert kept["quality"] > kept["near_duplicates"] > kept["decontamination"] == kept["secrets"] > 0.5 * total
    assert docs.select("doc_id").distinct().count() == kept["secrets"]
    assert docs.filter(docs.text.rlike("AKIA[A-Z0-9]{14}|[0-9a-f]{16}")).count() == 0
    packed = C.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == kept["secrets"]


def test_one_row_of_each_group_stays_whatever_the_ids(spark):
    one, two, three = ("".join(f"{word}{k} " for k in range(60)) for word in ("red", "blue", "green"))
    rows = [(1, one), (2, one), (2, two), (2, two), (None, two), (None, three), (None, three)]
    kept = C.keep_one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert {(r.doc_id, r.text) for r in kept} == {(1, one), (2, two), (None, three)} and len(kept) == 3


def test_columns_of_any_name_survive(spark, tmp_path):
    text = "".join(f"word{k} " for k in range(80))
    rows = [(1, text, "a", 5, "x", "l"), (2, text, "b", 6, "y", "m"), (3, "another text", "c", 7, "z", "n")]
    schema = "doc_id long, text string, row_key string, row int, file string, _metadata string"
    docs = spark.createDataFrame(rows, schema)
    docs.write.parquet(f"{tmp_path}/docs")
    for table in (docs, spark.read.parquet(f"{tmp_path}/docs")):
        kept = C.keep_one_of_each_group(spark, table, "")
        assert kept.schema == docs.schema and sorted(map(tuple, kept.collect())) == [rows[0], rows[2]]
        assert "SortMergeJoin" not in kept._jdf.queryExecution().toString()


def test_odd_rows_and_empty_table(spark, data_root, tmp_path):
    odd = spark.createDataFrame([(1, None, "en", "a", None), (None, "", None, None, 0), (2, "", None, None, 0),
                                 (2, "", None, None, 0)],
                                spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").schema)
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    for _, stage in C.STAGES:
        assert stage(spark, odd, str(tmp_path)).count() <= 4
        stage(spark, odd.limit(0), str(tmp_path)).collect()
    odd.limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert C.run(spark, str(tmp_path)).count() == 0
