from collections import Counter

from corpus_pipeline import STAGES, drop_benchmark_items, run
from tests.llm.rows import documents, sentence


def test_only_rows_with_benchmark_items_go(spark, tmp_path):
    item = sentence(1, 30)
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    clean = [sentence(10 + i, 60) for i in range(6)]
    docs = documents(spark, [*clean, f"{clean[0]} {item}", f"{item} {clean[1]}", None])
    # Two ids for all rows, one of them missing.
    docs = docs.selectExpr("if(doc_id % 2 = 0, null, 7L) doc_id", "text", "lang", "source", "n_chars")
    kept = drop_benchmark_items(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0, r["text"] or "") for r in kept.collect()) == sorted(
        [(7 * (i % 2), text) for i, text in enumerate(clean)] + [(0, "")])


def test_all_stages_on_odd_rows(spark, tmp_path):
    """Null, empty, repeated and very long texts go through every stage."""
    clean = [sentence(i, 60) for i in range(40)]
    # Made-up insults, labelled as toxic below.
    rude = [f"{sentence(200 + i, 6)} vile scumbag filth" for i in range(20)]
    item = sentence(900, 30)
    texts = [*clean, *rude, clean[0], f"{clean[1]} x1", f"{item} {clean[2]}", None, None, "", sentence(901, 30_000), clean[3]]
    docs = documents(spark, texts, [None if i % 3 else "a" for i in range(len(texts))])
    docs.union(docs.where("doc_id >= 60")).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, 1, int(40 <= i < 60)) for i in range(60)], "doc_id long, quality int, toxic int").write.parquet(
        str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(0, item), (1, "?!"), (2, None)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = spark.read.parquet(str(tmp_path / "documents.parquet"))
    numbers = {}
    for name, stage in STAGES[:-1]:
        out = str(tmp_path / name)
        stage(spark, kept, str(tmp_path)).write.parquet(out)
        columns, kept = kept.columns, spark.read.parquet(out)
        assert kept.columns == columns
        numbers[name] = Counter(r["doc_id"] for r in kept.collect())
    assert set(range(40)) <= set(numbers["toxicity"]) and not set(range(40, 60)) & set(numbers["toxicity"])
    similar = numbers["near_duplicates"]
    assert [sum(similar[i] for i in group) for group in [(0, 60), (1, 61), (3, 67)]] == [1, 1, 1] and set(range(4, 40)) <= set(similar)
    assert similar - numbers["decontamination"] == Counter({62: similar[62]})
    rows = run(spark, str(tmp_path)).collect()
    assert Counter(r["doc_id"] for r in rows) == numbers["source_mix"]
