"""The corpus pipeline on a small table and on one without rows."""

import corpus_pipeline


def test_stages_take_effect_and_keep_the_columns(spark, small, scratch):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    odd = docs.limit(1).selectExpr("doc_id + 100000 as doc_id", "'123' as text", "lang", "source", "n_chars")
    kept = {}
    now = docs.unionByName(odd)
    for name, stage in corpus_pipeline.STAGES:
        now = stage(spark, now, small)
        now.write.parquet(f"{scratch}/{name}")
        now = spark.read.parquet(f"{scratch}/{name}")
        assert now.columns[:5] == docs.columns
        kept[name] = {r["doc_id"] for r in now.select("doc_id").collect()}
    assert kept["language identification"] == {r["doc_id"] for r in docs.collect()}
    sizes = [len(k) for k in kept.values()]
    assert sizes == sorted(sizes, reverse=True) and sizes[0] > sizes[1] > sizes[2] and now.columns[5:] == ["shard"]
    # Columns named like those that the stages work with stay as they are.
    names = ["target", "repeats", "source_size", "size", "row", "doc", "found", "key"]
    more = odd.selectExpr("doc_id", "'Some words to keep' as text", "lang", "source", "n_chars", *[f"'{n}' as {n}" for n in names])
    for _, stage in corpus_pipeline.STAGES:
        more = stage(spark, more, small)
    assert more.count() > 0 and all(r[n] == n for r in more.collect() for n in names)
    nothing = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        nothing = stage(spark, nothing, small)
    assert nothing.count() == 0
