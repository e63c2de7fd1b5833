"""The corpus pipeline chains its stages over whole tables."""

import corpus_pipeline


def test_stages_pass_on_documents_and_the_last_encodes_them(spark, data_root):
    root = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, root)
        assert kept.columns == docs.columns, name
        assert kept.join(docs, "doc_id", "left_anti").isEmpty() and not kept.isEmpty(), name
    found = corpus_pipeline.run(spark, root)
    assert found.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "ids"]
    assert 0 < found.count() <= docs.count()
    assert found.where("size(ids) <> n_tokens OR sha2(array_join(ids, ' '), 256) <> ids_sha256").isEmpty()


def test_stages_accept_empty_tables(spark, data_root):
    root = f"{data_root}/sf0.001"
    none = spark.read.parquet(f"{root}/documents.parquet").limit(0)
    assert all(stage(spark, none, root).isEmpty() for _, stage in corpus_pipeline.STAGES)
