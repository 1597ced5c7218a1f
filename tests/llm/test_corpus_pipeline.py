"""The stages in order over a small made-up corpus."""

import random

import corpus_pipeline
from pipelens.llm.jobs import read_table


def test_stages(spark, tmp_path):
    rng = random.Random(1)
    prose = lambda n=80: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))
    item, twice = prose(20), prose()
    good = [prose() for _ in range(60)]
    poor = [prose().replace(" ", "%% ") for _ in range(20)]
    secret = "token=" + "0a" * 20  # made up
    texts = [*good, *poor, twice, twice, f"{prose()} {item} {prose()}", f"{prose()} {secret} end", None, ""]
    rows = [(k, t, "en", "s", len(t or ""), "extra") for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int, keep string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    labels = [(k, int(k < 60)) for k in range(80)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")

    kept, folder = read_table(spark, str(tmp_path), "documents"), str(tmp_path)
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        result = stage(spark, kept, folder)
        assert result.columns == docs.columns
        result.write.parquet(f"{tmp_path}/{number}")
        kept = spark.read.parquet(f"{tmp_path}/{number}")
    left = {r.doc_id: r for r in kept.collect()}
    assert {*range(60), 80, 83} <= set(left) <= {*range(60), 80, 83, 84}
    assert "[SECRET] end" in left[83].text and left[83].n_chars == len(left[83].text)
    encoded = {r.doc_id: r.decoded for r in corpus_pipeline.run(spark, folder).collect()}
    assert encoded == {k: r.text or "" for k, r in left.items()}


def test_documents_without_ids(spark, tmp_path):
    rng = random.Random(2)
    prose = lambda n=60: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))
    alone, with_id, item = prose(), prose(), prose(20)
    rows = [(None, alone, 1), (None, alone, 2), (None, with_id, 3), (7, with_id, 4), (None, f"{prose()} {item}", 5), (8, prose(), 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint int")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path))
    found = sorted((str(r.doc_id), r.text) for r in kept.collect())
    assert kept.columns == docs.columns
    assert found == sorted([("None", alone), ("7", with_id), ("None", rows[4][1]), ("8", rows[5][1])])
    clean = corpus_pipeline.drop_benchmark_leaks(spark, kept, str(tmp_path)).collect()
    assert sorted(r.text for r in clean) == sorted([alone, with_id, rows[5][1]])
