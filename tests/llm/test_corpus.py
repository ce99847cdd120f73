"""Each corpus operator against a brute-force version, an exact round trip or texts it must tell apart.

All texts are made up for the tests.
"""

import math
import os
import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from sellthrough.llm import (backoff, contamination, digests, html_text, langid, packing, quality, repeats,
                             simhash, token_files)
from sellthrough.operators import components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, words string"


def prose(seed: int, n: int, parts: str = "ka lo mi ter un da so per ni vo") -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(parts.split(), k=rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    passage = prose(99, 60)
    rows = [prose(k, 40 + 7 * k) for k in range(20)]
    rows += [rows[3], rows[3], None, "", " \n\t", "a", "a  b\n\nc", rows[5] + " " + passage, passage + " " + rows[6], "é" * 300, "xy " * 200]
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, None, "s", None, "clash") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("size", [0, 1, 1023, 1024, 5000])
def test_blocks_keep_outliers(size):
    ids = np.random.default_rng(size).integers(0, 900, size).astype(np.uint32)
    ids[::97] = 2**32 - 1
    assert (token_files.unpack(token_files.pack(ids)) == ids).all()


def test_pieces_fill_sequences_without_gaps(docs, texts):
    rows = packing.pack(packing.token_pieces(docs, vocabulary("word_bpe_49k.json"), 64), 64).collect()
    assert {r["doc_id"] for r in rows} == set(range(len(texts)))
    sequences = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 64
    assert len(sequences) <= math.ceil(sum(r["length"] for r in rows) / 64) + 2


def test_tokenizer_and_packing_run_in_separate_tasks(spark, docs, monkeypatch):
    monkeypatch.setattr(packing, "pack", lambda pieces, capacity: pieces)
    pieces = corpus_pipeline.pack_sequences(spark, docs, "")
    assert "MapInArrow" not in pieces._jdf.queryExecution().executedPlan().toString() and pieces.count() >= docs.count()


def test_components_equal_union_find(spark):
    rng = random.Random(1)
    links = [(rng.randrange(60), rng.randrange(60)) for _ in range(45)] + [(100 + k, 101 + k) for k in range(9)]
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    found = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted(map(tuple, found)) == sorted((x, root(x)) for x in parent if root(x) != x)


def test_close_fingerprints_are_linked_in_large_tiles(spark):
    rng = random.Random(2)
    values = {rng.getrandbits(63) for _ in range(60)}
    values |= {v ^ 1 << rng.randrange(60) ^ 1 << rng.randrange(60) for v in list(values)[:30] for _ in range(3)}
    table = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    found = components.connected_components(simhash.close_fingerprints(table, 3, tile=8)).collect()
    roots = {r["node"]: r["root"] for r in found}
    near = [(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= 3]
    assert near and all(roots.get(a, a) == roots.get(b, b) for a, b in near)
    linked = {x for pair in near for x in pair}
    assert set(roots) <= linked


def test_exact_copies_leave_one_document(docs, texts):
    kept = {r["doc_id"] for r in simhash.keep_one_of_each(docs).collect()}
    assert 3 in kept and not kept & {20, 21}
    assert set(range(20)) <= kept


@pytest.mark.parametrize("keep_first", [False, True])
@pytest.mark.parametrize("most_kinds", [repeats.MOST_KINDS, 1])
def test_repeated_strings_equal_brute_force(docs, texts, keep_first, most_kinds):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[k:k + 200] for d in data for k in range(len(d) - 199))
    first = {}
    for row, d in enumerate(data):
        for k in range(len(d) - 199):
            first.setdefault(d[k:k + 200], (row, k))
    for r in repeats.without_repeats(docs, keep_first=keep_first, most_kinds=most_kinds).collect():
        d = data[r["doc_id"]]
        gone = {b for k in range(len(d) - 199) for b in range(k, k + 200)
                if seen[d[k:k + 200]] > 1 and not (keep_first and first[d[k:k + 200]] == (r["doc_id"], k))}
        assert bytes(r["_kept"]) == bytes(x for k, x in enumerate(d) if k not in gone)
        assert r["words"] == "clash"


def test_texts_are_shuffled_once_to_cut_repeats(spark, docs, capsys):
    most = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        cut = repeats.cut_repeats(docs)
        cut.collect()
        cut.explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", most)
    final = capsys.readouterr().out.split("Initial Plan")[0]
    assert any("text#" in line and "Exchange hashpartitioning(id#" in line for line in final.splitlines() if "ReusedExchange" in line)


def test_suffixes_are_ranked_alphabetically():
    x = np.random.default_rng(1).integers(0, 256, 2000).astype(np.uint8)
    x[300:700], x[1500:1900] = x[900:1300], 7
    suffixes = [x[k:k + 200].tobytes() for k in range(len(x) - 199)]
    rank = {s: k for k, s in enumerate(sorted(set(suffixes)))}
    assert repeats.suffix_ranks(x, 200).tolist() == [rank[s] for s in suffixes]


def test_very_long_text_of_one_character_keeps_its_first_string(spark):
    rows = [(1, "-" * 9_000_000), (2, "x" + "-" * 300), (3, prose(1, 50)), (3, prose(1, 50))]
    found = repeats.without_repeats(spark.createDataFrame(rows, "doc_id long, text string"), keep_first=True).collect()
    kept = {r["doc_id"]: bytes(r["_kept"]).decode() for r in found}
    # All strings but the first start inside it, so only its first byte is covered by no other.
    assert len(found) == 4 and kept == {1: "-", 2: "x", 3: prose(1, 50)}


def test_long_texts_are_searched_in_little_memory():
    x = np.frombuffer(random.Random(3).randbytes(3_000_000), np.uint8)
    tracemalloc.start()
    found = sum(len(repeats._runs(part, at, 200)[0]) for part, at, _ in repeats._parts(x, np.array([0, len(x)]), 200))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found > 10_000 and peak < 100e6


def test_line_that_many_texts_share(spark):
    line = prose(5, 60)
    rows = [(k, f"{prose(100 + k, 40)} {line} {prose(900 + k, 40)}") for k in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for most_kinds in (repeats.MOST_KINDS, 10):
        for r in repeats.without_repeats(docs, keep_first=True, most_kinds=most_kinds).collect():
            own = dict(rows)[r["doc_id"]]
            assert (line in bytes(r["_kept"]).decode()) == (r["doc_id"] == 0)
            assert r["_removed"] == (0 if r["doc_id"] == 0 else len(own) - len(r["_kept"])) and r["_spans"] == (r["doc_id"] > 0)


def test_backoff_scores_equal_plain_counts(docs, texts):
    split = [(t or "").encode().split() for t in texts]
    single = Counter(w for s in split for w in s)
    double = Counter(p for s in split for p in zip([None, *s], s))
    total = sum(single.values())
    for r in backoff.document_scores(docs).collect():
        s = split[r["doc_id"]]
        score = sum(math.log(double[p] / (single[p[0]] if p[0] else len(texts)) if double[p] > 1 else 0.4 * single[p[1]] / total)
                    for p in zip([None, *s], s))
        assert r["n_words"] == len(s) and r["log_score"] == pytest.approx(score)


def test_rare_words_of_a_large_corpus_keep_their_counts(spark):
    rows = [(k, " ".join(f"w{k}x{i}" for i in range(10_000))) for k in range(30)] + [(30, "w1x1 w2x2 w1x1")]
    found = {r["doc_id"]: r["log_score"] for r in backoff.document_scores(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[0] == pytest.approx(10_000 * math.log(0.4 / 300_003))
    assert found[30] == pytest.approx(math.log(0.4 * 3 / 300_003) * 2 + math.log(0.4 * 2 / 300_003))


def test_frequent_bigrams_are_sent_once_a_block(spark):
    rows = spark.createDataFrame([(k, "a b " * 50_000) for k in range(4)], "doc_id long, text string").coalesce(1)
    sent = [backoff._unpack(r["counts"])[1] for r in backoff.block_counts(rows, 8).where("keys is not null").collect()]
    # Document starts, all words, two words and three bigrams.
    assert sorted(np.concatenate(sent).tolist()) == [4, 4, 199_996, 200_000, 200_000, 200_000, 400_000]


def test_language_of_unseen_texts(spark):
    kinds = {"x": "ka lo mi ter un", "y": "sch ung ei ber aus"}
    rows = [(k, prose(k, 50, kinds[lang]), lang) for k in range(40) for lang in kinds]
    trees = langid.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    new = [(1, prose(900, 12, kinds["x"])), (2, prose(901, 12, kinds["y"])), (3, None), (4, "12 !"), (5, "")]
    found = {r["doc_id"]: r for r in langid.predict(spark.createDataFrame(new, "doc_id long, text string"), trees).collect()}
    assert [found[k]["lang_pred"] for k in range(1, 6)] == ["x", "y", "und", "und", "und"]
    assert all(0 <= r["score"] <= 1 for r in found.values())


def test_digests_recognise_edited_texts(docs, texts):
    found = {r["doc_id"]: r for r in digests.edited_likeness(docs).collect()}
    for k, text in enumerate(texts):
        text, after = text or "", texts[k - 1] or ""
        assert found[k]["edited_text"] == text[:len(text) - len(text) // 2] + after[:len(text) // 2]
    assert found[21]["near_next"] == 1 and found[21]["fingerprint"] == found[3]["fingerprint"]
    assert found[19]["near_edited"] > 0.25 > found[19]["near_next"]


@pytest.mark.parametrize("size", [60, 100, 160, 250])
def test_half_of_a_short_text_is_recognised(size):
    texts = [prose(k, size)[:size] for k in range(200)]
    mixed = [t[:size - size // 2] + texts[k - 1][:size // 2] for k, t in enumerate(texts)]
    ranks = np.arange(digests.CLASSES + 1)
    plain, changed = (digests.digests([t.encode() for t in v], ranks) for v in (texts, mixed))
    won = sum(digests.likeness(plain[k], changed[k]) > digests.likeness(plain[k], plain[k - 1]) for k in range(200))
    assert won >= 198


def test_benchmark_passages_copied_and_reworded(spark, docs):
    passages = [prose(500 + k, 25) + ". " + prose(600 + k, 6) + "." for k in range(5)]
    benchmark = spark.createDataFrame([*enumerate(passages), (9, None), (10, "")], "item_id long, text string")
    changed = passages[1].split()
    changed[2:25:6] = ["other"] * len(changed[2:25:6])
    more = [(1000, prose(1, 40) + " " + passages[0] + " " + prose(2, 40)), (1001, prose(3, 30) + " " + " ".join(changed))]
    both = docs.select("doc_id", "text").unionByName(spark.createDataFrame(more, "doc_id long, text string"))
    found = contamination.contaminated(both, benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(1000, 0), (1001, 1)}


def test_copies_are_found_for_thousands_of_passages(spark):
    passages = [prose(5000 + k, 38) for k in range(2000)]
    benchmark = spark.createDataFrame([*enumerate(passages)], "item_id long, text string")
    rows = [(k, prose(9000 + k, 40) + " " + passages[k] + " " + prose(8000 + k, 40)) for k in range(0, 2000, 10)]
    found = contamination.contaminated(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(k, k) for k, _ in rows}


def test_copies_of_short_and_long_passages_are_found(spark):
    passages = [prose(5000 + k, n) for k, n in enumerate((3, 4, 6, 8, 10, 100, 400, 900) * 5)]
    benchmark = spark.createDataFrame([*enumerate(passages)], "item_id long, text string")
    rows = [(k, prose(9000 + k, 40 + k) + " " + p + " " + prose(8000 + k, 40)) for k, p in enumerate(passages)]
    found = contamination.contaminated(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert {(k, k) for k, _ in rows} <= {(r["doc_id"], r["item_id"]) for r in found}


def test_reworded_passage_of_one_sentence_is_found(spark):
    passage = prose(700, 30)
    changed = passage.split()
    changed[1:24:3] = ["other"] * len(changed[1:24:3])
    unanswered = [*changed[:25], *["other"] * 5]
    rows = [(k, prose(70 + k, 30) + " " + " ".join(w) + " " + prose(80 + k, 30)) for k, w in enumerate((changed, unanswered))]
    rows += [(k, prose(k, 60)) for k in range(100, 160)]
    benchmark = spark.createDataFrame([(5, passage + ".")], "item_id long, text string")
    found = contamination.contaminated(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert [(r["doc_id"], r["item_id"]) for r in found] == [(0, 5)]


def test_main_text_of_unseen_layout(spark):
    page = """<html><head><title>T</title></head><body><div class="sidebar">S</div><article><h1>A &amp;
    B</h1><p>One<b>two</b> three.<p>Four<div class="comments"><p>C</p></div></article><form>F</form><script>x("</p>")</script></body>"""
    rows = [(1, "u", page), (2, None, None), (3, "u", "")]
    found = html_text.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in found} == {1: "A & B Onetwo three. Four", 2: "", 3: ""}


def test_head_ends_without_its_closing_tag():
    head = "<html><head><meta charset=x><title>T</title><noscript><img src=y>N</noscript><style>p {}</style>"
    for page in (head + "<p>One two", head + "One two", head + "</head><p>One two", head + "<body><p>One two"):
        assert [t for t in html_text._Tree(page).text if t] == ["One two"]


def test_quality_rules_reject_noise(spark):
    rows = [(k, prose(k, 60)) if k % 2 else (k, prose(k, 60).replace(" ", "### ")) for k in range(200)]
    table = spark.createDataFrame([*rows, (500, None), (501, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, k % 2) for k in range(150)], "doc_id long, label int")
    kept = {r["doc_id"] for r in quality.keep_good(table, labels).collect()} - {500, 501}
    assert kept == set(range(1, 200, 2))


def test_quality_filter_writes_no_copy_of_the_texts(spark, docs, monkeypatch):
    written = []
    monkeypatch.setattr(quality, "staged", lambda df, name: written.append(df.columns) or df)
    labels = spark.createDataFrame([(k, k % 2) for k in range(20)], "doc_id long, label int")
    assert quality.keep_good(docs, labels, least=0.0).count() == docs.count()
    assert written and not any("text" in columns for columns in written)


def test_empty_tables(spark, empty):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert simhash.near_duplicates(empty).count() == 0
    assert repeats.cut_repeats(empty).columns == empty.columns and repeats.cut_repeats(empty).count() == 0
    assert contamination.without_contaminated(empty, benchmark).count() == 0
    assert corpus_pipeline.pack_sequences(spark, empty, "").count() == 0
    assert backoff.document_scores(empty).count() == 0
    assert digests.edited_likeness(empty).count() == 0
    assert langid.predict(empty, langid.train(empty)).count() == 0
    assert quality.keep_good(empty, spark.createDataFrame([], "doc_id long, label int")).count() == 0
