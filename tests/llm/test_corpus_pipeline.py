import corpus_pipeline


def test_stages_keep_columns_and_take_effect(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").checkpoint()
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, docs, sf0001).checkpoint()
        counts.append(kept.count())
        if name != "sharding":
            assert kept.columns == docs.columns
            docs = kept
    assert counts[0] > counts[1] > counts[2] > counts[3]
    assert counts[4] == counts[5]
    assert kept.select("shard").distinct().count() == 40
