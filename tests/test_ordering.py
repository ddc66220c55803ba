import random

import numpy as np
import pytest
from pyspark.sql.functions import desc

from offerlake.operators.ordering import exact_quantiles, with_row_number
from tests.builders import Build
from tests.support import rows


@pytest.mark.parametrize("bands", [1, 7])
def test_row_numbers_are_independent_of_shuffle_partition_count(spark, bands):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", bands)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    numbers = random.Random(3).sample(range(1000), 300)
    df = Build(session).frame(
        "odd boolean, n int", [(n % 2 == 1 or None, n) for n in numbers]
    )
    groups = [
        sorted((n for n in numbers if n % 2 == parity), reverse=True)
        for parity in (0, 1)
    ]
    expected = sorted(
        (n, i, len(group)) for group in groups for i, n in enumerate(group, start=1)
    )
    numbered_df = with_row_number(df, ["odd"], [desc("n")])
    assert rows(numbered_df, "n", "position", "group_size") == expected


def test_quantiles_match_numpy_for_each_group(build):
    rng = random.Random(4)
    groups = {
        "single": [5.0],
        "pair": [1.0, 1e12],
        "mostly one value": [7.0] * 200 + [rng.uniform(0, 9) for _ in range(99)],
        "one band": [1000 + rng.random() for _ in range(50)],
        None: [rng.uniform(-1, 1) * 10 ** rng.randrange(-3, 9) for _ in range(500)]
        + [0.0],
    }
    values = [(key, value) for key, group in groups.items() for value in [*group, None]]
    quantiles = {
        "least": 0.0,
        "low": 0.1,
        "median": 0.5,
        "upper": 0.75,
        "greatest": 1.0,
    }
    specs = {name: ("v", p) for name, p in quantiles.items()}
    actual_df = exact_quantiles(
        build.frame("key string, v double", values), ["key"], specs
    )
    assert {row[0]: row[1:] for row in actual_df.collect()} == {
        key: pytest.approx(
            (len(group), *np.quantile(group, list(quantiles.values()))), rel=1e-12
        )
        for key, group in groups.items()
    }


def test_quantiles_ignore_nulls_per_column(build):
    df = build.frame(
        "key int, a double, b double", [(1, 1, 10), (1, 2, 30), (1, 9, None)]
    )
    actual_df = exact_quantiles(
        df, ["key"], {"mid_a": ("a", 0.5), "low_b": ("b", 0.25)}
    )
    assert rows(actual_df, "mid_a", "low_b") == [(2, 15)]
