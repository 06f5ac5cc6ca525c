"""Very long monotonous texts, rows that repeat and archives of many sizes."""

import gzip
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopfloor.llm import packing, personal_data, queries, samples, vector_search, warc
from shopfloor.llm.queries import tokenizer_file
from shopfloor.llm.spans import trained


@pytest.mark.parametrize("unit", [" ", "\n", "7", "x", " 7"])
def test_long_monotonous_texts_are_encoded_like_any_other(unit):
    path, text = tokenizer_file("byte_bpe_50k.json"), unit * 1_200_000
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert packing.document_ids(text, path, 2).tolist() == [*expected, 2]


def test_personal_data_at_any_place_of_a_long_numeric_text():
    # A made-up telephone number between made-up readings, at places around the ends of windows.
    model, reading = trained(), "12,345.50 "
    for before in (0, 170, 180, 190, 200, 205, 500):
        text = reading * before + "call (555) 201-4477 " + reading * 300
        start = text.index("(555")
        assert ("phone", start, start + 14) in personal_data.all_spans(text, model)[1], before


def test_nearest_vectors_of_repeated_rows(spark):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((1500, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] * 3 + [(5, [9.0] * 16)]  # the larger vector of id 5 does not count
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {}
    for r in vector_search.nearest_vectors(frame, F.col("vec_id") % 100 == 0).collect():
        got.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    whole = np.floor(1024 * vectors).astype(int)
    for query in range(0, 1500, 100):
        scores = whole @ whole[query]
        order = [int(i) for i in np.lexsort((np.arange(1500), -scores)) if i != query][:10]
        assert got[query] == {rank: (i, int(scores[i])) for rank, i in enumerate(order, 1)}


def test_archives_inflate_in_any_parts_and_in_linear_time():
    content = random.Random(1).randbytes(3 << 20)
    members = gzip.compress(content[:1000]) + b"\0" * 7 + gzip.compress(b"") + gzip.compress(content[1000:])
    for size in (1, 999, 1 << 20, len(members)):
        data = members if size > 1 else members[:1500]
        parts = [data[i:i + size] for i in range(0, len(data), size)]
        if size == 1:
            with pytest.raises(ValueError, match="ends within"):
                list(warc.inflate(parts))
        else:
            assert b"".join(warc.inflate(parts)) == content
    record = b"WARC/1.1\r\nContent-Length: 1000\r\n\r\n" + b"x" * 1000 + b"\r\n\r\n"
    seconds = []
    for records in (20_000, 80_000):
        start = time.perf_counter()
        assert sum(1 for _ in warc.split_records([record * records])) == records
        seconds.append(time.perf_counter() - start)
    assert seconds[1] < 12 * seconds[0]


def test_sample_is_bounded_if_ids_repeat(spark):
    docs = spark.createDataFrame([(1, f"text {i}") for i in range(500)] + [(2, "other")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (1, 1), (2, 0)], "doc_id long, toxic int")
    rows = samples.labelled_sample(docs, labels, "toxic", "doc_id", "text", 10).collect()
    assert sorted(map(tuple, rows)) == [("other", 0), ("text 0", 1)]


def test_second_count_of_tokens_encodes_nothing_new(spark, tmp_path, monkeypatch):
    spark.createDataFrame([(1, "one two"), (2, None), (3, "one two")], "doc_id long, text string").write.parquet(
        str(tmp_path / "documents.parquet"))
    monkeypatch.setattr(queries, "warehouse_dir", lambda spark, name: str(tmp_path / name))
    first = sorted(map(tuple, queries.document_token_counts(spark, str(tmp_path)).collect()))
    cached = lambda: sum(1 for f in (tmp_path / "token-counts").rglob("*.parquet") if f.stat().st_size)
    files = spark.read.parquet(*[str(f) for f in (tmp_path / "token-counts").rglob("*.parquet")]).count()
    assert cached() and files == 2
    assert sorted(map(tuple, queries.document_token_counts(spark, str(tmp_path)).collect())) == first
    assert spark.read.parquet(*[str(f) for f in (tmp_path / "token-counts").rglob("*.parquet")]).count() == files
