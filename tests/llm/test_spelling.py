"""Spelling variants against all one-edit neighbours listed in plain Python."""

import random
import re
from collections import Counter, defaultdict
from zlib import crc32

import pytest

from shopfloor.llm import spelling

SCHEMA = "doc_id long, text string, word string"


def plain_variants(docs: list[tuple]) -> set[tuple]:
    counts = Counter()
    for doc_id, text, *_ in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            chance = crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            at = chance % len(run)
            counts[run[:at] + run[at + 1:] if chance % spelling.DAMAGE_DIVISOR == 0 else run] += 1
    words = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    near, open_places = defaultdict(set), defaultdict(set)
    for word in words:
        for at in range(len(word)):
            shorter = word[:at] + word[at + 1:]
            open_places[word[:at], word[at + 1:]].add(word)
            if shorter in words:
                near[word].add(shorter)
                near[shorter].add(word)
    for group in open_places.values():
        for word in group:
            near[word] |= group - {word}
    top = {w: min(near[w], key=lambda v: (-words[v], v)) for w in words if near[w]}
    form = {w: v for w, v in top.items() if words[v] >= 10 * words[w]}

    def root(word):
        return root(form[word]) if word in form else word
    return {(w, form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()}


@pytest.fixture(scope="module")
def docs():
    """Made-up words with typing errors, common ones and rare ones, and words beyond the levels of the trie."""
    rng = random.Random(3)
    base = ["".join(rng.choices("abé", k=rng.randint(6, 10))) for _ in range(60)] + ["ab" * 17, "a" * 32, "a" * 40, "a" * 41]
    rows = []
    for doc_id in range(300):
        words = rng.choices(base, weights=[1 / (i + 1) for i in range(len(base))], k=60)
        for i in rng.sample(range(60), 6):
            at = rng.randrange(len(words[i]))
            words[i] = words[i][:at] + rng.choice(["", "b", "É", "x" + words[i][at]]) + words[i][at + 1:]
        rows.append((doc_id if doc_id % 9 else None, " ".join(words).capitalize(), "other column"))
    return rows + [(1, None, ""), (2, "", ""), (2, "1 + 1", ""), rows[5], rows[5]]


def test_variants_match_plain_python(spark, docs):
    got = spelling.spelling_variants(spark.createDataFrame(docs, SCHEMA)).collect()
    assert set(map(tuple, got)) == plain_variants(docs)
    assert len(got) == len({r.word for r in got})
    assert any(r.form for r in got) and any(len(r.word) > 32 and r.n_near for r in got)


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([(1, "short words", "")], SCHEMA)).collect() == []


def test_very_long_words(spark):
    run = "ab" * 50_000
    rows = [(i, f"{run} {run}b {run}b", None) for i in (1, 2, 3)]
    got = {len(r.word): (r.n, r.n_near) for r in spelling.spelling_variants(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {100_000: (3, 1), 100_001: (6, 1)}
