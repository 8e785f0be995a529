"""Groups of linked ids. All links are made up."""

import pytest

from bankwatch.llm.near_duplicates import connected


@pytest.mark.parametrize("links", [[], [(1, 2)], [(i, i + 1) for i in range(40)], [(0, 9), (3, 9), (3, 5), (6, 7), (7, 8), (6, 8)]])
def test_every_linked_id_finds_the_smallest_one(spark, links):
    root = {i: i for link in links for i in link}
    for _ in root:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    found = connected(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted(map(tuple, found)) == sorted(root.items())


def test_links_are_worked_out_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    links = spark.createDataFrame([(i, i + 1) for i in range(20)], "a long, b long").mapInArrow(counted, "a long, b long")
    assert connected(links).count() == 21
    assert seen.value == 20
