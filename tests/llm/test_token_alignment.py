"""Token alignment against the two libraries and plain loops, on texts made up for the test."""

import os
import random
from collections import Counter, defaultdict

import pytest

from bankwatch.llm import token_alignment
from bankwatch.llm.token_alignment import COUNTS, align_tokens

PATHS = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain(texts):
    import sentencepiece
    import tokenizers

    a_side = tokenizers.Tokenizer.from_file(PATHS[0])
    a_side.encode_special_tokens = True
    b_side = sentencepiece.SentencePieceProcessor(model_file=PATHS[1])
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(printable)))}
    out, held = [], Counter()
    for text in texts:
        a = a_side.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_side.encode(text) if text else []
        a_bytes = [bytes(byte_of[c] for c in a_side.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(b_side.id_to_piece(i)[3:5], 16)]) if b_side.is_byte(i) else b_side.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            out.append(([], [], [], []))
            continue
        at = {}
        for side, parts in (("a", a_bytes), ("b", b_bytes)):
            place, at[side] = 0, []
            for p in parts:
                at[side].append((place, place + len(p)))
                place += len(p)
        links = [(a[i], b[j]) for i, (s, e) in enumerate(at["a"]) for j, (s2, e2) in enumerate(at["b"]) if s < e2 and s2 < e]
        ends = sorted({e for _, e in at["a"]} & {e for _, e in at["b"]})
        groups = [[",".join(str(i) for i, (_, e) in zip(ids, at[side]) if low < e <= high) for side, ids in (("a", a), ("b", b))]
                  for low, high in zip([0, *ends], ends)]
        out.append((a, b, links, groups))
        held.update(set(links))
    highest = defaultdict(int)
    for (x, _), n in held.items():
        highest[x] = max(highest[x], n)
    return [
        (len(a), len(b), len(g), len(li), sum(held[p] == highest[p[0]] for p in li), sum(held[p] for p in li), ";".join(map("|".join, g)))
        for a, b, li, g in out
    ]


@pytest.mark.parametrize("block_bytes, fan_in, frame", [(4 << 20, 64, 1 << 16), (300, 2, 5)])
def test_alignment_matches_the_libraries(spark, monkeypatch, block_bytes, fan_in, frame):
    for name, value in (("BLOCK_BYTES", block_bytes), ("FAN_IN", fan_in), ("FRAME", frame)):
        monkeypatch.setattr(token_alignment, name, value)
    pick = random.Random(3)
    bits = ["the", " ", "  ", "\n", " \n ", "\t", "ühren", "étroit", "don't", "'s", "12345", "<|endoftext|>", "</s>", "<s>", "<unk>", "<0x41>", "😀",
            "▁", " ", "漢字", "ﬁ", "é", "\x00", "!!!", "a.b", "internationalisation", "​", " the", " of"]
    texts = ["", None, " ", "the", "the ", " the", "a  b   c", "x" * 3000, "  ".join("ab") * 40]
    texts += ["".join(pick.choice(bits[:10]) + pick.choice(bits) for _ in range(pick.randrange(25))) for _ in range(120)]
    texts += [" ".join(pick.choice(["grey", "ships", "étroit", "unter", "12"]) for _ in range(30)) for _ in range(30)]
    # Repeated ids, and columns whose names clash with the result's and with those used on the way.
    df = spark.createDataFrame([(i % 99, t, i, i) for i, t in enumerate(texts)], "n_a long, text string, number long, node long")
    found = sorted(align_tokens(df.repartition(3), *PATHS).collect(), key=lambda r: r.number)
    assert [r.node for r in found] == list(range(len(texts)))
    got = [tuple(r[c] for c in (*COUNTS, "n_best", "count_sum", "groups")) for r in found]
    for text, mine, expected in zip(texts, got, plain([t or "" for t in texts]), strict=True):
        assert mine == expected, repr(text)
    assert sum(g[0] > 0 for g in got) > 60
    assert align_tokens(df.limit(0), *PATHS).count() == 0


def test_very_long_texts(spark):
    texts = [" " * 300_000, "a" * 100_000, "ab " * 200_000, "\n" * 100_000]
    found = align_tokens(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, text string"), *PATHS, digest=True)
    assert all(r.n_a > 0 and len(r.groups) == 64 for r in found.collect())
