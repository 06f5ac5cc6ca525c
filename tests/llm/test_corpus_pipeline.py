"""Stages of the corpus pipeline on documents without an id and on ids that repeat."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string"


def prose(seed: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklm", k=6)) for _ in range(40))


def test_only_near_copies_are_dropped(spark, tmp_path):
    a, b, c, d, e = map(prose, range(5))
    rows = [(1, a), (2, a), (None, a), (None, b), (None, c), (None, c), (3, d), (3, e), (3, e)]
    got = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, SCHEMA), str(tmp_path)).collect()
    assert sorted(map(tuple, got), key=str) == sorted([(1, a), (None, b), (None, c), (3, d), (3, e)], key=str)


def test_leaked_documents_are_dropped_without_an_id_too(spark, tmp_path):
    item, a, b = map(prose, range(3))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(None, f"{a} {item}"), (None, a), (None, None), (5, f"{item} {b}"), (5, b)]
    got = corpus_pipeline.drop_leaked(spark, spark.createDataFrame(rows, SCHEMA), str(tmp_path)).collect()
    assert sorted(map(tuple, got), key=str) == sorted([(None, a), (None, None), (5, b)], key=str)


COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, rating int, item string, id string, row int, doc string"


@pytest.fixture
def tables(spark, tmp_path):
    """Labels and a benchmark beside documents whose other columns have names that the stages use inside."""
    good, bad = [prose(i) for i in range(30)], [f"buy now {i} " * 30 for i in range(30)]
    docs = [(i, t, "en", "site", len(t), i, "an item", "an id", i, "a doc") for i, t in enumerate([*good, *bad, good[0]])]
    docs += [(None, None, None, None, None, 1, None, None, None, None), (99, "", "en", "site", 0, 2, "", "", 0, "")]
    labels = [(i, int(i < 30), 0) for i in range(60)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, good[1])], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path), spark.createDataFrame(docs, COLUMNS)


def test_stages_keep_columns_with_clashing_names(spark, tables):
    folder, docs = tables
    before = {r.doc_id: r for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder)
        assert after.schema.simpleString() == docs.schema.simpleString(), name
        for row in after.collect():
            assert row[5:] == before[row.doc_id][5:], name


def test_stages_without_documents(spark, tables):
    folder, docs = tables
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).collect() == [], name


def test_whole_pipeline(spark, tables):
    folder, docs = tables
    docs.write.parquet(f"{folder}/documents.parquet")
    packed = {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()}
    assert set(range(2, 30)) | {0} <= packed
    assert not packed & {1, 60}  # a leaked benchmark item and a copy of document 0
