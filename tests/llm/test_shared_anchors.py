"""Anchors that several texts share, packed and merged in blocks of any size. All texts are made up."""

import numpy as np
import pyarrow as pa
import pytest

from bankwatch.llm import repeated_passages as rp
from bankwatch.llm.tables import in_map
from bankwatch.llm.words import texts


def expected_places(rows):
    """Places of anchors that two rows hold, and of all others, row by row."""
    held = {}
    for number, text in enumerate(rows):
        for part in texts(pa.array([text])):
            for h in rp.anchors(part)[2].tolist():
                held.setdefault(h, set()).add(number)
    place = lambda some: {h & rp.PLACES for h, numbers in held.items() if some(numbers)}
    shared = place(lambda numbers: len(numbers) > 1)
    return shared, place(lambda numbers: len(numbers) == 1) - shared


@pytest.mark.parametrize("block", [1, 300, 2_000_000])
def test_maps_hold_exactly_the_shared_anchors(spark, monkeypatch, block):
    monkeypatch.setattr(rp, "PACKED_ANCHORS", block)
    rng = np.random.default_rng(5)
    letters = lambda n: "".join(chr(c) for c in rng.integers(97, 123, n))
    common, twice = letters(400), letters(120)
    rows = [None, "", "short", twice + letters(60) + twice]  # repeats within one text do not count
    rows += [letters(200) + common[i : i + 150] + letters(90) for i in range(0, 250, 10)]
    docs = spark.createDataFrame(list(enumerate(rows)), "id long, text string").repartition(3)
    shared, frequent = rp.shared_anchor_maps(docs)
    held, alone = (np.array(sorted(s)) for s in expected_places(rows))
    assert len(held) > 20 and in_map(shared, held).all()
    assert not in_map(shared, alone).any() and not frequent.any()


def test_empty_table_has_no_shared_anchors(spark):
    shared, frequent = rp.shared_anchor_maps(spark.createDataFrame([], "id long, text string"))
    assert not shared.any() and not frequent.any()


def test_frequent_anchors_are_counted_over_all_blocks(spark, monkeypatch):
    monkeypatch.setattr(rp, "TRANSFORM_BYTES", 20 * (2 * rp.LENGTH - rp.ANCHOR + 1))
    monkeypatch.setattr(rp, "PACKED_ANCHORS", 5)
    passage = "the same words stand in very many of these documents, from the first one to the last one"
    docs = spark.createDataFrame([(i, passage if i < 30 else f"{i} {passage[::-1]}"[:75]) for i in range(45)], "id long, text string")
    shared, frequent = rp.shared_anchor_maps(docs)
    (part,) = texts(pa.array([passage]))
    places = (rp.anchors(part)[2] & np.uint64(rp.PLACES)).astype(np.int64)
    assert in_map(frequent, places).all() and not in_map(shared, places).any()
    assert shared.any()


def test_every_run_of_bytes_has_its_smallest_hash_as_anchor():
    rng = np.random.default_rng(7)
    rows = ["", *("".join(map(chr, rng.integers(97, 100, n))) for n in (300, 49, 50, 0, 7, 120)), "a" * 80]
    (part,) = texts(pa.array(rows))
    hashes = rp.SubstringHashes(part.data).windows(rp.ANCHOR)
    expected = set()
    for number, (a, b) in enumerate(zip(part.bounds[:-1].tolist(), part.bounds[1:].tolist(), strict=True)):
        for start in range(a, b - rp.LENGTH + 1):
            run = range(start, start + rp.LENGTH - rp.ANCHOR + 1)
            expected |= {(i, number, int(hashes[i])) for i in run if hashes[i] == hashes[run].min()}
    assert set(zip(*(x.tolist() for x in rp.anchors(part)), strict=True)) == expected


def test_cuttings_of_many_anchors_go_through_small_transforms(monkeypatch):
    rng = np.random.default_rng(8)
    pieces, begins = [], []
    for _ in range(60):
        begins.append(len(pieces))
        passage = rng.integers(97, 123, 76).astype(np.uint8).tobytes()
        pieces += [passage, passage[:60], b"-" + passage[5:70], passage[20:]]
    ids = rng.permutation(len(pieces))
    whole, sizes = rp.earliest_holders, []
    monkeypatch.setattr(rp, "CACHED_BYTES", 2000)
    monkeypatch.setattr(rp, "earliest_holders", lambda p, i: sizes.append(sum(map(len, p))) or whole(p, i))
    found = rp.holders_by_anchor(pieces, ids, np.array(begins))
    assert found.tolist() == whole(pieces, ids).tolist()
    assert len(sizes) > 5 and max(sizes) < 2000 + 4 * 76
