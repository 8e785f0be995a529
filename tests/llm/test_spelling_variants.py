"""Spelling variants against a comparison of all pairs, on words made up for the test."""

import random
import re
from collections import Counter

import pytest

from bankwatch.llm.spelling_variants import GramIndex, group_variants


def edits(word, alphabet):
    for i in range(len(word) + 1):
        for c in alphabet:
            yield word[:i] + c + word[i:]
            yield word[:i] + c + word[i + 1 :]
        yield word[:i] + word[i + 1 :]


def by_all_edits(texts, min_length, times):
    runs = re.findall("[A-Za-zÀ-ÿ]+", "\n".join(t or "" for t in texts))
    lower = [re.sub("[A-Z]", lambda m: m[0].lower(), r) for r in runs]
    n = {w: c for w, c in Counter(lower).items() if len(w) >= min_length and c > 1}
    alphabet = set("".join(n))
    near = {w: {e for e in edits(w, alphabet) if e in n} - {w} for w in n}
    form = {w: min(near[w], key=lambda x: (-n[x], x)) if near[w] else None for w in n}
    form = {w: f if f and n[f] >= times * n[w] else None for w, f in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), n[w], len(near[w]), n[form[w]] if form[w] else None) for w in n}


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(11)
    stems = ["".join(pick.choice("aabcdeéÉÿ") for _ in range(pick.randrange(6, 13))) for _ in range(60)]
    found = [None, "", " ", "1 2 3", "Œuvres ŒUVRES", "a" * 3000 + " " + "a" * 3000]
    for stem in stems:
        word = stem
        for copies in (400, 30, 3, 2):  # a chain of ever rarer variants
            found += [" ".join([word.upper() if pick.random() < 0.2 else word] * pick.randrange(1, 4)) for _ in range(copies // 2)]
            word = pick.choice(list(edits(word, "abcé")))
    pick.shuffle(found)
    return found


@pytest.mark.parametrize("min_length, times", [(7, 10), (4, 2)])
def test_variants_match_all_pairs(spark, texts, min_length, times):
    # Repeated and null ids, and columns whose names clash with the result's.
    df = spark.createDataFrame([(i % 9 or None, t, i, "x") for i, t in enumerate(texts)], "doc_id long, text string, n int, word string")
    found = group_variants(df.repartition(4), min_length=min_length, times=times).collect()
    expected = by_all_edits(texts, min_length, times)
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found} == expected
    assert len(found) == len(expected)
    assert sum(f is not None for f, *_ in expected.values()) > 30


def test_an_edit_touches_no_more_grams_than_stated():
    pick = random.Random(2)
    word = lambda n: "".join(pick.choice("abc") for _ in range(n))
    for _ in range(300):
        index = GramIndex({word(pick.randrange(2, 5)) for _ in range(25)}, 5)
        w = word(pick.randrange(7, 12))
        grams = index.grams(w)
        own = Counter(w[a:b] for a, b in grams)
        for e in edits(w, "abc"):
            kept = own & Counter(e[a:b] for a, b in index.grams(e))
            assert kept.total() >= len(grams) - index.touched(w, grams) >= 1


def test_no_words(spark):
    df = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert group_variants(df).count() == group_variants(df.limit(0)).count() == 0
