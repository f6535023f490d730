"""The pipeline's stages on odd made-up documents: columns stay, decisions take effect."""

import corpus_pipeline

from .corpus import SCHEMA, sample


def test_stages(spark, scratch_dir):
    docs = spark.createDataFrame(sample(), SCHEMA)
    spark.createDataFrame([(20, 1, 0), (21, 0, 0), (None, None, None)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    count = docs.count()
    for name, stage in corpus_pipeline.STAGES:
        out = corpus_pipeline.stored(stage(spark, docs, scratch_dir), name)
        if name != corpus_pipeline.STAGES[-1][0]:
            assert out.columns == docs.columns
            assert out.count() <= count
        docs, count = out, out.count()
    assert docs.select("doc_id").distinct().count() < 40 and "sequence_id" in docs.columns


def test_packing_follows_the_written_order(spark, scratch_dir):
    """Files of rising size, which Spark would read largest first."""
    ids = spark.range(0, 4000, 1, 4).selectExpr("id doc_id", "repeat(concat('word', id, ' '), 1 + int(id / 1000) * 40) text")
    ids.write.parquet(f"{scratch_dir}/docs")
    packed = corpus_pipeline.packed_sequences(spark, spark.read.parquet(f"{scratch_dir}/docs"), scratch_dir)
    order = [r["doc_id"] for r in packed.orderBy("sequence_id", "offset").select("doc_id").collect()]
    assert order == sorted(order) and len(set(order)) == 4000
