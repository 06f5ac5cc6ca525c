"""Each corpus operator against a brute-force version, a round trip or held-out accuracy, on small made-up rows."""

import collections
import math
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopfloor.llm import (decontamination, language_model, packing, personal_data, quality, simhash, spans, token_counts,
                           toxicity, vector_search, warc)
from shopfloor.llm.components import connected_components
from shopfloor.llm.queries import tokenizer_file

WORDS = "the of and mill lathe steel part order torque gauge µm große façade 12 seven bolt nut cut weld".split()


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) * rng.randrange(2) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)
    texts = [prose(rng, rng.randrange(5, 120)) for _ in range(60)]
    texts += texts[:5] + [texts[6] + " end", None, "", "", "one", " \t\n ", "x " * 40_000, "a" * 50_000, "\x00 odd ퟿\U0001f600"]
    rows = [(i, t, "name", 1) for i, t in enumerate(texts)] + [(None, texts[0], None, None), (3, texts[3], "again", 2)]
    # Extra columns have names that operators use inside.
    return spark.createDataFrame(rows, "doc_id long, text string, id string, score int").repartition(3).cache()


def test_fingerprints_and_groups_match_all_pairs(docs):
    rows = simhash.near_duplicates(docs).collect()
    assert len(rows) == docs.count()
    prints = {r.fingerprint: int(r.fingerprint, 16) for r in rows}
    group = {p: {p} for p in prints}
    for a in prints:
        for b in prints:
            if (prints[a] ^ prints[b]).bit_count() <= 3 and group[a] is not group[b]:
                group[a] |= group[b]
                for member in group[b]:
                    group[member] = group[a]
    ids = collections.defaultdict(set)
    for r in rows:
        ids[r.fingerprint].add(r.doc_id)
    for r in rows:
        assert r.component_id == min(i for p in group[r.fingerprint] for i in ids[p] if i is not None)
    assert {r.fingerprint for r in rows if r.doc_id in (66, 67, 68, 70)} == {"0" * 16}


def test_fingerprint_hash_is_the_one_of_spark(spark):
    value = spark.sql("select xxhash64('a b c')").first()[0] % 2**64
    assert simhash.text_fingerprint(b"A b\tC") == value


def test_crowded_buckets_are_cut_again_with_the_same_result(spark):
    rng = random.Random(5)
    base = [rng.getrandbits(64) for _ in range(4)]
    prints = {b ^ sum(1 << k for k in rng.sample(range(64), rng.randrange(5))) for b in base for _ in range(60)}
    table = spark.createDataFrame([(p - (p >> 63 << 64),) for p in prints], "fingerprint long")
    results = [{r.node: r.component for r in connected_components(simhash.link_fingerprints(table, 3, cut)).collect()}
               for cut in (4096, 2)]
    assert results[0] == results[1] and len(results[0]) > 100


def test_components_around_a_node_with_most_links(spark):
    """One node holds most links, beside many small components and a chain that leads to it."""
    links = spark.sql("""select 5000L a, id b from range(5001, 9000) union all select id, id + 1 from range(4990, 5000)
                         union all select 2 * id, 2 * id + 1 from range(10000, 12000)""")
    got = {r.node: r.component for r in connected_components(links).collect()}
    expected = {n: 4990 for n in range(4990, 9000)} | {n: n - n % 2 for n in range(20000, 24000)}
    assert got == expected


def test_components_of_a_long_chain(spark):
    links = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    got = connected_components(links.union(spark.sql("select 900L, 901L"))).collect()
    assert {tuple(r) for r in got} == {(i, 0) for i in range(201)} | {(900, 900), (901, 900)}


def test_packing_keeps_every_token_once(docs):
    path = tokenizer_file("byte_bpe_50k.json")
    rows = packing.pack_documents(docs, path).collect()
    sequences = collections.defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at and length > 0
            at += length
        assert at <= 1024
    library = Tokenizer.from_file(path)
    for r in docs.filter("doc_id != 3 and doc_id is not null").collect():
        ids = library.encode(r.text or "", add_special_tokens=False).ids + [2]
        own = sorted((p for p in rows if p.doc_id == r.doc_id), key=lambda p: p.piece)
        assert sum(p.length for p in own) == len(ids) and all(p.length == 1024 for p in own[1:])
        for p in own:
            assert p.ids_crc32 == zlib.crc32(np.array(ids[p.start:p.start + p.length], "<u4").tobytes())
    assert len(sequences) == math.ceil(sum(r.length for r in rows) / 1024)


def test_token_counts_come_from_the_cache_the_second_time(spark, docs, tmp_path):
    path, cache = tokenizer_file("piece_bpe_32k.model"), str(tmp_path / "cache")
    first = token_counts.count_tokens(docs, path, cache).collect()
    model = token_counts._model(path)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    assert len(first) == docs.count()
    assert all(r.n_tokens == len(model.encode(texts[r.doc_id])) and r.n_bytes == len(texts[r.doc_id].encode())
               for r in first if r.doc_id is not None)
    size = spark.read.parquet(cache).count()
    assert size == docs.select(F.coalesce("text", F.lit(""))).distinct().count()
    token_counts.count_tokens(docs, path, cache)
    assert spark.read.parquet(cache).count() == size


def test_language_model_beats_word_frequencies_on_held_out_texts(spark):
    rng = random.Random(1)
    follows = {w: rng.sample(WORDS, 3) for w in WORDS}
    rows = []
    for i in range(300):
        words = [rng.choice(WORDS)]
        for _ in range(40):
            words.append(rng.choice(follows[words[-1]]))
        rows.append((i, " ".join(words)))
    rows += [(300, None), (301, "never seen"), (None, "The of")]
    got = language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    remainder = lambda i: zlib.crc32(("" if i is None else str(i)).encode()) % 7
    tokens = {i: (t or "").lower().split() + [None] for i, t in rows}
    counts = collections.Counter(w for i, words in tokens.items() if remainder(i) != 2 for w in words)
    total = sum(counts.values())
    for r in got:
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens[r.doc_id])
        assert r.base_score == pytest.approx(base) and r.train_tokens == total
        assert (r.n_tokens, r.n_known) == (len(tokens[r.doc_id]), sum(counts[w] > 0 for w in tokens[r.doc_id]))
    held_out = [r for r in got if r.held_out]
    assert sum(r.score for r in held_out) > 0.7 * sum(r.base_score for r in held_out)


def test_archives_give_pages_back(spark, tmp_path):
    html = ["<p>ü\r\n\r\n</p>", "same", "same", None, "", "WARC/1.1\r\n", "x" * 3_000_000]
    pages = spark.createDataFrame([(i, f"http://a/{i}\n", h) for i, h in enumerate(html)] + [(None, None, "alone")],
                                  "page_id long, url string, html string").repartition(2)
    folder = str(tmp_path / "web")
    got = {r.page_id: r for r in warc.archive_pages(pages, folder).collect()}
    assert [got[i].record_type for i in range(7)] == ["response", "response", "revisit", "response", "revisit"] + ["response"] * 2
    assert (got[2].refers_to, got[4].refers_to, got[1].refers_to) == (1, 3, None)
    assert all(got[i].payload_bytes == len((h or "").encode()) for i, h in enumerate(html))
    records = warc.read_records(warc.read_index(spark, f"{folder}/archives"), f"{folder}/archives").collect()
    assert {bytes(r.payload).decode() for r in records if r.payload is not None} == {h or "" for h in html} | {"alone"}
    assert got[2].payload_digest == got[1].payload_digest


def test_toxicity_on_unseen_spellings(spark):
    # Made-up texts with mild insults; the held-out ones misspell them.
    rng = random.Random(2)
    insult = lambda i: rng.choice(["blockhead", "nincompoop"] if zlib.crc32(str(i).encode()) % 5 else ["blockhaed", "nincompooop"])
    plain = lambda: " ".join(rng.choices(WORDS, k=20))
    rows = [(i, f"{plain()} {insult(i) if i % 2 else 'the'} {plain()}", i % 2) for i in range(400)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, toxic int")
    got = toxicity.score_toxicity(docs, labels).collect()
    assert len(got) == 402 and all(0 <= r.score <= 1 for r in got)
    held_out = [r for r in got if r.held_out and r.doc_id < 400]
    assert sum(r.predicted == r.doc_id % 2 for r in held_out) >= 0.9 * len(held_out)
    assert toxicity.score_toxicity(docs, labels.limit(0)).count() == 402


def test_leaks_are_found_whole_and_edited(spark):
    rng = random.Random(4)
    items = [(i, prose(rng, 30)) for i in range(20)] + [(98, "of the"), (99, None)]
    texts = [(i, f"{prose(rng, 50)} {items[i % 20][1].upper() if i % 3 else items[i % 20][1].replace('steel', 'stel')} {prose(rng, 9)}")
             for i in range(60)] + [(100 + i, prose(rng, 100)) for i in range(50)] + [(200, None), (201, "")]
    got = decontamination.find_passages(spark.createDataFrame(texts, "doc_id long, text string"),
                                        spark.createDataFrame(items, "item_id long, text string")).collect()
    found = {(r.doc_id, r.item_id) for r in got}
    assert found <= {(i, i % 20) for i in range(60)} and len(found) >= 57


def test_leaks_of_every_length_are_found_with_a_fifth_of_the_words_changed(spark):
    # Made-up items, copied with damaged words.
    rng = random.Random(9)
    sizes, items, texts = (5, 8, 12, 16, 20, 25, 40), [], []
    for size in sizes:
        for _ in range(40):
            words = ["".join(rng.choices("abcdefghijklm", k=rng.randrange(4, 10))) for _ in range(size)]
            items.append((len(items), " ".join(words)))
            for places in ([0], rng.sample(range(size), size // 5)):
                copy = [f'"{w}' if i in places else w for i, w in enumerate(words)]
                texts.append((len(texts), f"{prose(rng, 20)} {' '.join(copy)} {prose(rng, 20)}"))
    got = decontamination.find_passages(spark.createDataFrame(texts, "doc_id long, text string"),
                                        spark.createDataFrame(items, "item_id long, text string")).collect()
    found = {(r.doc_id, r.item_id) for r in got}
    for k, size in enumerate(sizes):
        for change in (0, 1):
            assert sum((2 * i + change, i) in found for i in range(40 * k, 40 * k + 40)) >= 38, (size, change)


def test_leaks_of_every_length_are_found_with_a_letter_changed_in_most_words(spark):
    # Made-up items, copied with a letter replaced, added or left out in a share of their words.
    rng = random.Random(12)
    sizes, shares, items, texts = (5, 10, 16, 25, 40), (0.2, 0.5, 0.8), [], []
    for size in sizes:
        for _ in range(40):
            words = ["".join(rng.choices("abcdefghijklm", k=rng.randrange(4, 10))) for _ in range(size)]
            items.append((len(items), " ".join(words)))
            for share in shares:
                copy = list(words)
                for k in rng.sample(range(size), round(size * share)):
                    at = rng.randrange(len(copy[k]))
                    copy[k] = copy[k][:at] + rng.choice(["", "x", copy[k][at] + "x"]) + copy[k][at + 1:]
                texts.append((len(texts), f"{prose(rng, 20)} {' '.join(copy)} {prose(rng, 20)}"))
    got = decontamination.find_passages(spark.createDataFrame(texts, "doc_id long, text string"),
                                        spark.createDataFrame(items, "item_id long, text string")).collect()
    found = {(r.doc_id, r.item_id) for r in got}
    near = {(d, d // 3) for d, text in texts if decontamination.fewest_edits(items[d // 3][1], text) <= 0.2 * len(items[d // 3][1])}
    assert found <= near
    for k, size in enumerate(sizes):
        for j, share in enumerate(shares):
            these = {(3 * i + j, i) for i in range(40 * k, 40 * k + 40)} & near
            assert len(these) > 20 and len(these & found) >= 0.95 * len(these), (size, share)


def test_very_short_items_are_found_on_request(spark):
    texts = [(1, "We sell blue widgets."), (2, "blue or green widgets"), (3, None), (4, "BLUE WIDGETS"), (5, "yes")]
    items = [(1, "blue widgets"), (2, "yes"), (3, ""), (4, None)]
    search = lambda **more: {(r.doc_id, r.item_id) for r in decontamination.find_passages(
        spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"),
        **more).collect()}
    assert search() == set()
    assert search(min_words=1) == {(1, 1), (4, 1), (5, 2)}


def test_few_words_are_compared_letter_by_letter(monkeypatch):
    rng = random.Random(12)
    word = lambda: "".join(rng.choice("abcdefghijklmnopqrstuvwxyzéß漢") for _ in range(rng.randrange(1, 45)))
    items = [word() for _ in range(300)]
    near = [w[:i] + c + w[i + k:] for w in items for i in [rng.randrange(len(w))] for c in ("", "q") for k in (0, 1)]
    words = [w.encode() for w in items + near + [word() for _ in range(20_000)] if w]
    one_by_one = decontamination.Symbols({w.encode() for w in items})
    at_once = decontamination.Symbols({w.encode() for w in items})
    expected = [one_by_one[w] for w in words]
    compared, shortened = [], decontamination._shortened
    monkeypatch.setattr(decontamination, "_shortened", lambda w: compared.append(w) or shortened(w))
    assert at_once.of(words).tolist() == expected
    assert len(compared) < 0.2 * len(words)


def test_only_texts_without_a_near_passage_are_left_out_early():
    rng = random.Random(10)
    for _ in range(300):
        item, text = ("".join(rng.choice("abcd") for _ in range(rng.randrange(12, 40))) for _ in range(2))
        text += item[:9] + "x" + item[10:]
        edits = decontamination.fewest_edits(item, text)
        assert decontamination.may_hold(item, text, edits)
    assert not decontamination.may_hold("abcdefghijkl", "mnopqrstuvwxyz", 2)


def test_fewest_edits_matches_the_distance_table():
    rng = random.Random(6)
    for _ in range(200):
        item, text = ("".join(rng.choice("abc") for _ in range(rng.randrange(low, 14))) for low in (1, 0))
        row = [0] * (len(text) + 1)
        for i, c in enumerate(item, 1):
            new = [i]
            for j, d in enumerate(text, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (c != d)))
            row = new
        assert decontamination.fewest_edits(item, text) == min(row)


def test_personal_data(spark):
    # All addresses and numbers are made up.
    text = 'Mail a.b@c.example.com or 1.2.3.4, not 1.2.3.400; +1 (555) 010-9999; card 4111 1111 1111 1111; token = "9f86d081884c7d659a2feaa0"'
    docs = spark.createDataFrame([(1, text), (2, None), (3, "version 3.0")], "doc_id long, text string")
    rows = {r.doc_id: r for r in personal_data.find_personal_data(docs).collect()}
    assert tuple(rows[1])[1:5] == (1, 1, 1, 1) and "secret:" in rows[1].spans
    assert rows[2].spans == rows[3].spans == ""
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(docs).collect()}
    assert masked[1].startswith("Mail <email> or <ip>, not") and "9f86" not in masked[1] and masked[2] is None


def test_numbers_next_to_others_are_masked():
    # All addresses and numbers are made up.
    model = spans.trained()
    assert personal_data.masked("call +1 (826) 555-4081 10.20.30.40 now", model) == "call <phone> <ip> now"
    assert personal_data.masked("to a.77@mail.example.com 5755695738806562 and", model) == "to <email> <card> and"


def test_span_model_on_new_examples():
    model, examples = spans.trained(), spans._examples(200, random.Random(99))
    right = sum([(spans.KINDS[k], a, b) for a, b, k in marked] == spans.best_spans(text, *model) for text, marked in examples)
    assert right >= 170


def test_quality_drops_junk_and_keeps_prose(spark):
    rng = random.Random(8)
    junk = lambda: rng.choice([lambda: "BUY NOW!! " * 30, lambda: " | ".join(prose(rng, 1) for _ in range(60))])()
    rows = [(i, prose(rng, 80) + "." if i % 2 else junk(), None if i % 7 == 0 else "site", "a") for i in range(300)]
    docs = spark.createDataFrame(rows + [(900, None, None, None)], "doc_id long, text string, source string, lang string")
    labels = docs.filter("doc_id < 200").select("doc_id", (F.col("doc_id") % 2).alias("quality"))
    got = quality.rate_documents(docs, labels).collect()
    assert len(got) == 301
    assert all(r.rating.keep == bool(r.doc_id % 2) for r in got if 200 <= r.doc_id < 300)


def test_vector_search_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "DATA_ROWS", 100)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(700, 6)).round(2)
    vectors[300:500] = vectors[7]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [1.0, None]), (1002, [float("nan")] * 6), (None, [1.0] * 6)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = {tuple(r) for r in vector_search.nearest_vectors(table, F.col("vec_id") % 20 == 0).collect()}
    whole = np.floor(1024 * vectors).astype(int)
    expected = set()
    for q in range(0, 700, 20):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(700), -scores)) if i != q][:10]
        expected |= {(q, rank, int(i), int(scores[i])) for rank, i in enumerate(order, 1)}
    assert got == expected


def test_vector_search_with_parts_of_queries_and_large_numbers(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "DATA_ROWS", 150)
    monkeypatch.setattr(vector_search, "QUERY_ROWS", 20)
    rng = np.random.default_rng(3)
    vectors = np.floor(rng.normal(size=(600, 5)) * rng.choice([1, 1000], size=(600, 1)))
    vectors[::9] = 0
    vectors[100:200, 3:] = 0
    rows = [(i, v.tolist()[:3 if 100 <= i < 200 else 5]) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {tuple(r) for r in vector_search.nearest_vectors(table, F.col("vec_id") % 6 == 0, k=4).collect()}
    whole = (1024 * vectors).astype(int)
    expected = set()
    for q in range(0, 600, 6):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(600), -scores)) if i != q][:4]
        expected |= {(q, rank, int(i), int(scores[i])) for rank, i in enumerate(order, 1)}
    assert got == expected


def test_cover_tree_of_equally_distant_vectors_takes_few_comparisons():
    compared = []

    class Counted(np.ndarray):
        def __matmul__(self, other):
            compared.append(len(self))
            return np.asarray(self) @ np.asarray(other)

    vectors = np.eye(3000).view(Counted)
    tree, order = vector_search.cover_tree(vectors, 100)
    assert sorted(order) == list(range(3000))
    assert sum(compared) < 200 * 3000  # however many vectors there are; a centre for each would take 3000 * 3000
    for leaf in vector_search.leaves(tree):
        assert np.linalg.norm(np.asarray(vectors)[order[leaf.start:leaf.stop]] - leaf.centre, axis=1).max() <= leaf.radius + 1e-9


def test_empty_tables(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string, source string, lang string, page_id long, url string, html string")
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    results = [simhash.near_duplicates(docs), packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json")),
               token_counts.count_tokens(docs, tokenizer_file("piece_bpe_32k.model"), str(tmp_path / "c")),
               language_model.score_texts(docs), warc.archive_pages(docs, str(tmp_path / "w")),
               toxicity.score_toxicity(docs, labels), quality.rate_documents(docs, labels),
               decontamination.find_passages(docs, docs.select(F.col("doc_id").alias("item_id"), "text")),
               personal_data.find_personal_data(docs),
               vector_search.nearest_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True))]
    assert [r.count() for r in results] == [0] * len(results)
