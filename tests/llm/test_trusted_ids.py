"""Trusted ids found by bit maps and by a shuffle, and verdicts against a plain count."""

import math
import re
from collections import Counter

import pytest

from bankwatch.llm import target_ratio


@pytest.mark.parametrize("broadcast_bytes", [64 << 20, 0])
def test_trusted_ids_are_marked(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(target_ratio, "BROADCAST_BYTES", broadcast_bytes)
    ids = [None, -40_000, -8, -1, 0, 1, 7, 8, 9, 32_767, 32_768, 32_769, 5_000_000, 2**40]
    docs = spark.createDataFrame([(i,) for i in [*ids, *[i + 1 if i is not None else 3 for i in ids]]], "doc_id long")
    trusted = spark.createDataFrame([(i,) for i in ids + ids], "doc_id long")
    marked = target_ratio.mark_trusted(docs, trusted).collect()
    assert len(marked) == docs.count()
    assert all((r.target == 1) == (r.doc_id is not None and r.doc_id in ids) for r in marked)


def test_verdicts_match_plain_count(spark):
    texts = ["calm grey sea " * 2 + " ".join(f"w{i % k}x" for i in range(80)) for k in (90, 70, 50, 3)] + [None, "", "a #b\n\n a #b\n", "é😀 |"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scores = target_ratio.bucket_scores(docs, spark.createDataFrame([(0,), (2,)], "doc_id long"))
    assert len(scores) == target_ratio.BUCKETS and sum(s != scores[0] for s in scores) > 50
    for r in target_ratio.rate_texts(docs, scores).collect():
        text = texts[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = Counter(x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x))
        assert r.word_chars == sum(map(len, words)) and r.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert r.n_dup_lines == sum(lines.values()) - len(lines)
        assert r.base_failed == (len(words) < 50 or 100 * r.n_repeat_words > 50 * len(words))
        assert r.kept == (not r.base_failed and r.score >= target_ratio.MIN_SCORE) and math.isfinite(r.score)
