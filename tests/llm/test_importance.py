"""Importance resampling against a plain version, and CRCs of word runs against zlib."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shopfloor.llm import importance, rolling_crc

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, score string"


def plain_runs(text: str | None, longest: int) -> list[list[int]]:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [[crc32(" ".join(words[i:i + n]).encode()) for i in range(len(words) - n + 1)] for n in range(1, longest + 1)]


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet=st.characters(codec="utf-8"), max_size=200), st.integers(1, 5))
def test_crc_of_every_word_run(text, longest):
    assert [runs.tolist() for runs in rolling_crc.word_run_crcs(text, longest)] == plain_runs(text, longest)


def test_crc_behind_a_very_long_text():
    text = "x" * 3_000_000 + " end of text"
    assert [r.tolist() for r in rolling_crc.word_run_crcs(text, 2)] == plain_runs(text, 2)


def plain_sample(docs: list[tuple], target: list[str], longest: int, buckets: int) -> list[tuple]:
    found = [[c % buckets for runs in plain_runs(text, longest) for c in runs] for _, text, _ in docs]
    corpus = Counter(b for runs in found for b in runs)
    wanted = Counter(c % buckets for text in target for runs in plain_runs(text, longest) for c in runs)
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (corpus.total() + buckets) / ((corpus[b] + 1) * (wanted.total() + buckets))))
            for b in range(buckets)]
    rows = []
    for (doc_id, text, _), runs in zip(docs, found):
        weight = sum(gain[b] for b in runs) // len(runs) if runs else 0
        name = "" if doc_id is None else doc_id
        chance = (int(hashlib.sha256(f"{importance.SEED}:{name}".encode()).hexdigest()[:8], 16) + 0.5) / 2 ** 32
        rows.append([doc_id, len(runs), weight, weight + math.floor(-1000 * math.log(-math.log(chance))), None,
                     len(plain_runs(text, 1)[0]) >= importance.MIN_WORDS])
    able = sorted((r for r in rows if r[5]), key=lambda r: (-r[3], -1 if r[0] is None else r[0]))
    for place, row in enumerate(able[:len(able) * importance.PERCENT // 100], 1):
        row[4] = place
    return [tuple(r[:5]) for r in rows]


@pytest.mark.parametrize("longest, buckets", [(1, 10_000), (3, 50)])
def test_sample_matches_plain_python(spark, longest, buckets):
    rng = random.Random(8)
    words = ["alpha", "Beta", "gamma-ray", "délta", "x1", "of", "the"]
    docs = [(i, " ".join(rng.choices(words, weights=rng.choices(range(1, 9), k=7), k=rng.randint(0, 60))), "") for i in range(400)]
    docs += [(None, "alpha " * 30, ""), (500, None, ""), (501, "", ""), docs[7], docs[7], (502, "?! " * 50, "")]
    target = ["alpha délta alpha x1", "Alpha of délta", None]
    got = importance.resample(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame([(t,) for t in target], "text string"),
                              longest=longest, buckets=buckets).collect()
    assert Counter(map(tuple, got)) == Counter(plain_sample(docs, target, longest, buckets))


def test_sample_of_nothing(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert importance.resample(nothing, nothing).collect() == []
