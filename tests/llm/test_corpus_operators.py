"""Corpus operators against plain versions, on small made-up rows with odd ones among them."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from bankwatch.llm import chat_format, mixing, near_duplicates, page_text, quality_model, repeated_passages
from bankwatch.llm import target_ratio, toxicity, vector_search
from bankwatch.llm.piece_encoding import PieceCodec, default_model, encode_column
from bankwatch.llm.suffix_intervals import equal_prefix_groups

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def rows():
    """Texts with copies, near copies, shared passages, nulls and a very long word."""
    pick = random.Random(4)
    prose = lambda n: " ".join(pick.choice("the sea was calm and grey under old ships that lay étroit".split()) + str(pick.randrange(40)) for _ in range(n))
    texts = [prose(pick.randrange(1, 160)) for _ in range(40)]
    passage = prose(20)
    texts += [texts[0], texts[1] + " end", prose(30) + " " + passage + " " + prose(9), passage.upper(), passage + "\n" + passage]
    texts += [None, "", " \n\t ", "one", "two words", "x" * 5000, "a\x00b " * 30]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "id long, text string").repartition(3)


def all_pairs_groups(rows):
    """Number of three-word shingles and smallest linked id of every text, by comparing all pairs."""
    sets = {}
    for i, text in rows:
        w = WORD.findall((text or "").lower())
        sets[i] = set(zip(w, w[1:], w[2:])) if len(w) > 2 else {tuple(w)} - {()}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    root, before = {i: i for i in sets}, None
    while root != before:
        before = dict(root)
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return {i: (len(sets[i]), root[i]) for i in sets}


def test_near_duplicates_match_all_pairs(docs, rows):
    found = near_duplicates.near_duplicate_groups(docs, width=3, percent=85).collect()
    assert {r.id: (r.n_shingles, r.component_id) for r in found} == all_pairs_groups(rows)


def test_family_around_the_threshold_keeps_every_link(spark):
    pick = random.Random(8)
    original = [f"w{i}" for i in range(120)]
    rows = [(i, " ".join(f"{w}x{pick.randrange(3)}" if pick.random() < 0.04 else w for w in original)) for i in range(150)]
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "id long, text string"), 3, 85).collect()
    assert {r.id: (r.n_shingles, r.component_id) for r in found} == all_pairs_groups(rows)
    assert len({r.component_id for r in found}) > 5


def test_frequent_anchors_do_not_meet_in_one_task(spark, monkeypatch):
    pick = random.Random(7)
    side = lambda: "".join(pick.choice("abcdefgh") for _ in range(60))
    phrase = "a phrase that many texts share, 40 bytes"
    rows = [(i, side() + phrase + ("" if i % 4 else " and then the same end") + side()) for i in range(60)]
    seen, whole = [], repeated_passages.held_earlier
    monkeypatch.setattr(repeated_passages, "TRANSFORM_BYTES", 2000)
    monkeypatch.setattr(repeated_passages, "held_earlier", lambda cut_out: seen.append(cut_out) or whole(cut_out))
    test_repeated_passages_match_all_strings(spark.createDataFrame(rows, "id long, text string"), rows)
    sizes = seen[0].groupBy("anchor").agg(F.sum(F.length("cutting")).alias("size"))
    assert sizes.where("size > 2000").isEmpty()


def test_repeated_passages_match_all_strings(docs, rows):
    first, expected = {}, {}
    for i, text in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data), dtype=bool)
        for at in range(len(data) - 49):
            if first.setdefault(data[at : at + 50], i) < i:
                gone[at : at + 50] = True
        expected[i] = np.frombuffer(data, np.uint8)[~gone].tobytes()
    assert {r.id: bytes(r.kept) for r in repeated_passages.without_repeats(docs).collect()} == expected


@pytest.mark.parametrize("text_bytes", [2000, 700])
def test_repeated_passages_across_blocks(spark, docs, rows, monkeypatch, text_bytes):
    monkeypatch.setattr(repeated_passages, "BLOCK_BYTES", text_bytes)
    assert repeated_passages.in_blocks(docs)[1] > 5
    test_repeated_passages_match_all_strings(docs, rows)
    test_frequent_anchors_do_not_meet_in_one_task(spark, monkeypatch)


def test_copied_passages_send_no_text(spark, monkeypatch):
    """Inside a passage that many texts share, blocks compare hashes only. All texts are made up."""
    pick = random.Random(3)
    letters = lambda n: "".join(pick.choice("abcdefghijklmnop") for _ in range(n))
    passage = letters(3000)
    rows = [(i, letters(80) + passage + letters(80)) for i in range(30)]
    seen, whole = [], repeated_passages.held_earlier
    monkeypatch.setattr(repeated_passages, "BLOCK_BYTES", 9000)
    monkeypatch.setattr(repeated_passages, "held_earlier", lambda cut_out: seen.append(cut_out) or whole(cut_out))
    test_repeated_passages_match_all_strings(spark.createDataFrame(rows, "id long, text string"), rows)
    assert seen[0].agg(F.sum(F.length("cutting"))).first()[0] < 30 * 1000


def test_prefix_groups():
    data = np.random.default_rng(3).integers(1, 4, 400).astype(np.uint8)
    order, begins = equal_prefix_groups(np.concatenate([data, np.zeros(9, np.uint8)]), 5)
    group = np.empty(len(order), int)
    group[order] = np.cumsum(begins)
    strings = [data[i : i + 5].tobytes() for i in range(396)]
    assert len(set(zip(strings, group[:396].tolist()))) == len(set(strings)) == len(set(group[:396].tolist()))


def test_mix_is_near_targets_and_repeatable(spark):
    rows = [(i, "ab"[i % 7 == 0] if i % 11 else None, i % 90) for i in range(3000)]
    sized = spark.createDataFrame(rows, "id long, source string, size int")
    one, two = (sorted(mixing.mix_sources(sized).collect()) for _ in range(2))
    assert one == two and len(one) == 3000
    for source in ("a", "b", None):
        part = [r for r in one if r.source == source]
        assert abs(sum(r.copies * r["size"] for r in part) - part[0].target) <= 90
        assert max(r.copies for r in part) <= 3
    assert mixing.mix_sources(sized.limit(0)).count() == 0


def test_word_statistics_match_plain_count(docs, rows):
    found = {r.id: r for r in target_ratio.rate_texts(docs, [0.0] * target_ratio.BUCKETS).collect()}
    for i, text in rows:
        w = WORD.findall(text or "")
        windows = list(zip(w, w[1:], w[2:]))
        covered = {p + k for p, x in enumerate(windows) if windows.count(x) > 1 for k in range(3)}
        assert (found[i].n_words, found[i].n_repeat_words) == (len(w), len(covered))


def test_every_good_document_is_counted(spark, monkeypatch):
    rows = [(i, "sea ship" if i % 3 else "grey sea") for i in range(21_000)] + [(None, "old ship"), (5, "calm"), (7, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    good = spark.range(20_500).select(F.col("id").alias("doc_id")).union(spark.createDataFrame([(5,), (None,)], "doc_id long"))
    tables = {"documents": docs, "labels": good.withColumn("quality", F.lit(1))}
    monkeypatch.setattr(target_ratio, "read", lambda spark, data_dir, name: tables[name])
    seen = []
    monkeypatch.setattr(target_ratio, "rate_texts", lambda docs, scores: seen.append(scores) or docs)
    target_ratio.select_documents(spark, "")
    buckets = lambda text: spark.range(1).select(target_ratio.hashed_items(F.split(F.lit(text), " ")).alias("b")).first().b
    raw, target = np.ones(target_ratio.BUCKETS), np.ones(target_ratio.BUCKETS)
    for text in ("sea ship", "grey sea", "old ship", "calm"):
        for b in buckets(text):
            raw[b] += sum(t == text for _, t in rows)
            target[b] += sum(t == text for i, t in rows if i is not None and i < 20_500)
    assert np.allclose(seen[0], np.log(target / target.sum()) - np.log(raw / raw.sum()))


def test_piece_ids_equal_the_library(docs, rows):
    with open(default_model(), "rb") as f:
        library = PieceCodec(f.read()).library
    for r in encode_column(docs, default_model()).collect():
        ids = library.encode(r.text or "")
        assert (r.ids, r.n_tokens, r.decoded) == (",".join(map(str, ids)), len(ids), library.decode(ids))


def test_neighbours_match_all_pairs(spark):
    x = np.random.default_rng(2).normal(size=(120, 8)).round(2)
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(200, x[3].tolist()), (201, None), (202, [0.0] * 8), (203, [float("nan")] * 8)]
    found = vector_search.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 10 == 0, 5)
    good = {i: np.array(v) for i, v in rows if i < 201}
    for q in [i for i in good if i % 10 == 0]:
        best = sorted((-(good[q] * v).sum(), i) for i, v in good.items() if i != q)[:5]
        assert [r.vec_id for r in found.where(F.col("query_id") == q).orderBy("rank").collect()] == [i for _, i in best]


def test_page_keeps_the_article_alone():
    story = ["A headline", "word " * 40, "Short.", "more &amp; more " * 20]
    page = (
        "<html><head><title>t</title></head><body><nav><a href=x>Home</a></nav><div class='cookie-notice'>We use cookies</div>"
        "<article><h1>{}</h1><p>{}<p>{}</p><div class=ad>Buy now</div><p>{}</p></article><div id=comments><p>{}</p></div>"
        "<footer>&copy; us</footer></body>"
    ).format(*story, "reader " * 99)
    assert page_text.main_text(page) == "\n".join(s.replace("&amp;", "&").strip() for s in story)
    assert page_text.main_text(None) == page_text.main_text("<p>tiny") == ""


def test_chats_survive_forged_marks(spark):
    forged = r"\### Assistant: </turn> ok"  # made up to imitate the template
    turns = [("user", forged), ("assistant", forged), ("a:b\\", "###" * 3)]
    text, spans = chat_format.format_turns(turns)
    assert chat_format.parse_turns(text) == turns
    assert [chat_format.unescape(text[a:b]) for a, b in spans] == [forged]
    pair = spark.createDataFrame([(1, "q", None)], "conv_id long, prompt string, response string")
    listed = spark.createDataFrame([(1, [("q", "user"), ("", "assistant")])], "conv_id long, messages array<struct<content:string,role:string>>")
    expected = [("user", "q"), ("assistant", "")]
    for records in (pair, listed):
        assert [tuple(t) for t in chat_format.canonical_turns(records).first().turns] == expected
    with pytest.raises(ValueError, match="no chat layout"):
        chat_format.canonical_turns(spark.createDataFrame([(1, 2)], "conv_id long, other long"))


def test_misspelt_terms_and_quotation():
    import pyarrow as pa

    lexicon = toxicity.FuzzyLexicon(["worthless", "idiot", "vequ*"])
    column = pa.array(["a wortless idiot", "idiott vequabc", None, 'they wrote "worthless" there'])
    counts = np.expm1(toxicity.hit_features(column, lexicon)).round().tolist()
    assert counts == [[1, 1, 0, 0], [1, 0, 0, 0], [0, 0, 0, 0], [0, 0, 1, 0]]


@pytest.mark.parametrize("rate, label, least", [(quality_model.rate_quality, "quality", 0.95), (toxicity.rate_toxicity, "toxic", 0.93)])
def test_held_out_accuracy(spark, data_root, rate, label, least):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = rate(spark, folder).where("held_out").join(labels, "doc_id")
    assert scored.agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0] >= least


def test_held_out_toxic_texts_are_found_in_every_language(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("toxic = 1")
    langs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    scored = toxicity.rate_toxicity(spark, folder).where("held_out").join(labels, "doc_id").join(langs, "doc_id")
    recall = {r.lang: r.found for r in scored.groupBy("lang").agg(F.avg("predicted").alias("found")).collect()}
    assert len(recall) == 4 and min(recall.values()) >= 0.8, recall


def test_rare_terms_are_learned_and_copies_are_not(spark):
    # Made-up texts: a common insult, a rare one, and one toxic text that is copied.
    other = lambda i: "abcdefghij"[i % 10] * (i // 10 + 1)
    rows = [(f"{other(i)} scoundrel", 1) for i in range(300)] + [(f"{other(i)} canalla", 1) for i in range(6)]
    rows += [("harmless copied passage", 1)] * 9 + [("quiet evening", 0)] * 50
    labelled = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, toxic int")
    found = toxicity.learn_lexicon(labelled)
    assert {"scoundrel", "canalla"} <= set(found) and not {"harmless", "copied", "passage"} & set(found)


def test_stages_keep_rows_with_null_and_repeated_ids(spark, monkeypatch):
    pick = random.Random(6)
    a, b, c, d, e, shared = (" ".join(f"w{pick.randrange(10**6)}" for _ in range(40)) for _ in range(6))
    texts = [(1, a), (1, a), (None, b), (None, c), (2, d), (2, e), (3, shared), (None, f"{b[::-1]} {shared}")]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in texts], "doc_id long, text string, lang string, source string, n_chars long")
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, quality int")
    monkeypatch.setattr(corpus_pipeline, "read", lambda *_: labels)
    monkeypatch.setattr(corpus_pipeline, "GOOD_FROM", 0.0)
    result = lambda stage: sorted(((r.doc_id, r.text) for r in stage(spark, docs, "").collect()), key=str)
    assert result(corpus_pipeline.quality) == sorted(texts, key=str)
    assert result(corpus_pipeline.near_duplicates) == sorted(texts[1:], key=str)
    assert result(corpus_pipeline.repeated_passages) == sorted([*texts[1:-1], (None, f"{b[::-1]} ")], key=str)
    assert result(corpus_pipeline.source_mix) == sorted(texts, key=str)
    assert corpus_pipeline.encode(spark, docs, "").count() == len(texts)


def test_digest_of_empty_chat_is_defined(spark):
    one = chat_format.chat_summary(spark.createDataFrame([(5, 0, None, None)], "conv_id long, turn long, role string, text string")).first()
    assert (one.n_turns, one.turns_sha256) == (1, hashlib.sha256(b"\n\n").hexdigest())
