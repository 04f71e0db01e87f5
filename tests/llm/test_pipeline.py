"""The pipeline from documents to windows, on rows with nulls, repeats and borrowed column names."""

import corpus_pipeline
from pyspark.sql import functions as F

from eventkeep.llm import queries
from eventkeep.llm.tables import stored
from odd_documents import TEXTS, documents

BORROWED = ("_found", "_normal", "_quality", "n_pseudonyms", "digest", "new")


def _folder(spark, path, texts, labels):
    docs = documents(spark, texts)
    docs.withColumns({name: F.lit("own") for name in BORROWED}).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return str(path)


def test_every_stage_keeps_its_rows_and_columns(spark, tmp_path):
    # Made-up texts: good ones are sentences, bad ones shout.
    good = [(i, " ".join(f"{w}{(i * k) % 17}a calm line" for k, w in enumerate("abcdefgh"))) for i in range(100, 160)]
    bad = [(i, f"BUY NOW {i} !!! " * 9) for i in range(200, 260)]
    labels = [(i, int(i < 200), 0) for i, _ in good + bad] + [(100, 1, 0), (999, None, None)]
    folder = _folder(spark, tmp_path, TEXTS + good + bad, labels)
    docs = queries.documents(spark, folder)
    wanted = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stored(stage(spark, docs, folder), "stage")
        assert kept.columns == wanted, name
        assert {tuple(r) for r in kept.select(*BORROWED).distinct().collect()} <= {("own",) * len(BORROWED)}
        assert kept.count() <= docs.count()
        docs = kept
    left = {r["doc_id"] for r in docs.collect()}
    assert not left & {i for i, _ in bad} and 100 in left
    pieces = corpus_pipeline.run(spark, folder)
    assert {r["doc_id"] for r in pieces.collect()} == left


def test_no_documents_give_no_windows(spark, tmp_path):
    assert corpus_pipeline.run(spark, _folder(spark, tmp_path, [], [])).isEmpty()


def test_texts_score_alike_when_nothing_is_learned(spark, tmp_path):
    held_out = spark.range(50).where(queries.training_split(F.col("id"), 7, 2)).first()["id"]
    folder = _folder(spark, tmp_path, [(held_out, "two words"), (held_out, None)], [])
    rows = sorted(map(tuple, queries.katz_scores(spark, folder).collect()))
    assert rows == [(held_out, True, 1, 0, 0, 0.0, 0.0), (held_out, True, 3, 0, 0, 0.0, 0.0)]
