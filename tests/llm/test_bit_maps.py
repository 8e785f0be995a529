"""Bit maps that Spark builds in pieces, against the places themselves."""

import numpy as np
from pyspark.sql import functions as F

from bankwatch.llm.tables import MAP_BITS, bit_maps, in_map


def test_bits_are_where_the_places_are(spark):
    last = (1 << MAP_BITS) - 1
    places = [0, 1, 63, 64, 32_767, 32_768, 5_000_001, last]
    df = spark.createDataFrame([(p,) for p in [*places, *places, None]], "place long")
    every, even = bit_maps(df, F.lit(True), F.col("place") % 2 == 0)
    assert sum(int(w).bit_count() for w in every.view(np.uint64)) == len(places)
    assert in_map(every, np.array(places)).all()
    assert in_map(even, np.array(places)).tolist() == [p % 2 == 0 for p in places]
    assert not bit_maps(df.limit(0), F.lit(True))[0].any()
