"""Which documents each stage of the pipeline keeps. All texts are made up."""

import random

import numpy as np

import corpus_pipeline

WORDS = [a + b for a in "ba be ku lo mi ra su ti vo zen".split() for b in "n r s ta mo lik den ora".split()]


def text(seed, count=80):
    return " ".join(random.Random(seed).choices(WORDS, k=count))


def test_stages_keep_the_right_documents(spark, tmp_path):
    item = text(900, 40)
    rows = [(i, text(i), "aa" if i % 2 else "bb", "web") for i in range(60)]
    rows += [(100, None, "aa", "web"), (101, " 12 -- 34", None, "web"),
             (102, text(1), "aa", None), (103, text(1), "aa", "web"),
             (104, f"{text(2)} other", "bb", "web"),
             (105, f"{text(901)} {item} {text(902)}", "aa", "web")]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(
        str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    docs, left = spark.read.parquet(str(tmp_path / "documents.parquet")), []
    everything = {r[0] for r in rows}
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns
        left.append({r.doc_id for r in kept.select("doc_id").collect()})
        docs = kept.checkpoint()
    assert everything - left[0] == {100, 101}
    assert left[0] - left[1] == {1, 102}
    assert left[1] - left[2] == {104}
    assert left[2] - left[3] == {105}

    packed = corpus_pipeline.run(spark, str(tmp_path)).toPandas()
    assert set(packed.doc_id) == left[3]
    texts = dict(r[:2] for r in rows)
    assert all(np.frombuffer(p.token_ids, "<u4")[-1] == 2 for p in packed.itertuples() if p.start + p.length == p.doc_tokens)
    assert packed.length.sum() > sum(len(texts[i].split()) for i in left[3])
