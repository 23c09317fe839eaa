"""Test the generic operators against brute-force results on skewed and edge-case data."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc, spark_partition_id

from stationload.functions.literals import constant_table
from stationload.operators import quantiles, ranking, substrings
from stationload.operators.components import connected_components
from stationload.operators.concurrency import run_concurrently
from stationload.operators.joins import Lookup, lookup_join
from stationload.operators.lineage import releasing_staged, stage
from stationload.operators.nearest import EARTH_RADIUS_M, nearest_within
from stationload.operators.sampling import sample_exact
from stationload.sources import files
from stationload.tasks.links import to_stars
from tests.compare import assert_same_rows, collect_sorted

QUANTILE_LEVELS = {"least": 0.0, "p25": 0.25, "p50": 0.5, "p999": 0.999, "most": 1.0}


@pytest.fixture
def skewed(spark):
    """Return 30,000 rows in 16 partitions; a third have key 1 and a sixth have a null key."""
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN 1 WHEN id % 6 = 1 THEN NULL ELSE id % 997 END AS key"
    )
    return spark.range(0, 30_000, 1, 16).selectExpr(key_expr, "id")


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_builtin_join(spark, skewed, either_join, how):
    dim_df = spark.range(1000).selectExpr("id div 2 AS key", "id AS value")
    assert_same_rows(
        lookup_join(skewed, dim_df, ["key"], how), skewed.join(dim_df, "key", how)
    )


@pytest.mark.parametrize("clustered", [False, True])
def test_salting_balances_skewed_join(
    spark, skewed, no_broadcast, configure, clustered
):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.shuffle.partitions", "32")
    df = skewed.repartition(16, "key") if clustered else skewed
    joined_df = lookup_join(df, spark.range(997).toDF("key"), ["key"])
    partition_sizes = [
        n for _, n in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 3_500


def test_salting_avoids_column_name_collisions(spark, skewed, no_broadcast):
    df = skewed.selectExpr("*", "id AS _salt", "id AS _BUCKET", "id AS `a.b`")
    dim_df = spark.range(997).selectExpr("id AS key", "id AS _pieces")
    assert collect_sorted(lookup_join(df, dim_df, ["key"])) == collect_sorted(
        df.join(dim_df, "key", "left")
    )


def test_lookup_is_small_only_below_broadcast_threshold(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "100k")
    assert Lookup(spark.range(100)).is_small
    for payload_expr in (
        "repeat('x', 2000)",
        "sequence(1, 500)",
        "array(struct(repeat('x', 2000)))",
    ):
        assert not Lookup(
            spark.range(100).selectExpr("id", f"{payload_expr} AS payload")
        ).is_small


def test_first_per_key_preserves_nulls(spark):
    df = constant_table(
        spark, [(1, 2, "b"), (1, 1, None), (2, 3, "c")], "k int, o int, v string"
    )
    assert collect_sorted(ranking.first_per_key(df, ["k"], ["o"])) == [
        (1, 1, None),
        (2, 3, "c"),
    ]
    assert collect_sorted(ranking.last_per_key(df, ["k"], ["o"])) == [
        (1, 2, "b"),
        (2, 3, "c"),
    ]


def test_top_per_group_limits_before_shuffle(skewed, capsys):
    ranking.top_per_group(skewed, ["key"], ["id"], 3).explain()
    assert "row_number(), 3, Partial" in capsys.readouterr().out


def test_global_row_number_is_sequential_across_partitions(skewed, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered_df, n_rows = ranking.add_global_row_number(
        skewed, [desc("key"), "id"], "pos"
    )
    expected = [row.id for row in skewed.orderBy(desc("key"), "id").collect()]
    assert numbered_df.rdd.getNumPartitions() == 8 and n_rows == 30_000
    assert collect_sorted(numbered_df, "pos", "id") == list(enumerate(expected, 1))


def expected_quantiles(values):
    non_null_values = [value for value in values if value is not None]
    if not non_null_values:
        return (0, *[None] * len(QUANTILE_LEVELS))
    expected = np.quantile(non_null_values, list(QUANTILE_LEVELS.values()))
    return pytest.approx((len(non_null_values), *expected), rel=1e-12, abs=1e-300)


def test_quantiles_of_small_and_oversized_groups(spark, either_join):
    rng = random.Random(1)
    groups = {
        "worked": [1.0, 2.0, 4.0, 10.0],
        "single": [3.0, None],
        "few nulls": [None] * 2,
        "many nulls": [None] * 200,
        "constant": [0.1] * 300,
        "mostly zero": [0.0] * 500 + [-0.0, 5e-324, 1e300],
        "signed": [rng.gauss(0, 50) for _ in range(900)] + [None] * 9,
        "packed": [1 + rng.randrange(2000) * 2.0**-50 for _ in range(900)]
        + [1 + 1e-8, 1.001],
    }
    chunks = [
        (name, v[i : i + 4]) for name, v in groups.items() for i in range(0, len(v), 4)
    ]
    df = constant_table(spark, chunks, "name string, chunk array<double>")
    result_df = quantiles.grouped_quantiles(
        df, ["name"], col("chunk"), 4, QUANTILE_LEVELS, sort_limit=20
    )
    actual = {row.name: tuple(row)[1:] for row in result_df.collect()}
    assert actual == {
        name: expected_quantiles(values) for name, values in groups.items()
    }
    assert actual["worked"][2:4] == (1.75, 3)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(st.none() | st.floats(-1e9, 1e9), max_size=40))
def test_exact_quantiles_without_grouping_keys(spark, values):
    df = constant_table(spark, zip(values), "x double")
    (actual,) = quantiles.exact_quantiles(
        df, [], "x", QUANTILE_LEVELS, sort_limit=2
    ).collect()
    assert tuple(actual) == expected_quantiles(values)


def test_sample_is_exact_uniform_and_independent_of_partitioning(spark):
    df = spark.range(200_000).selectExpr("id", "int(id % 7) AS part")
    sample = sample_exact(
        df, ["id", "part"], lambda n: 15 * n // 100, seed=42, sort_limit=3
    )
    repartitioned_sample = sample_exact(
        df.repartition(5), ["id", "part"], lambda n: 15 * n // 100, seed=42
    )
    assert sample.size == df.filter(sample.chosen).count() == 30_000
    assert df.filter(sample.chosen != repartitioned_sample.chosen).isEmpty()
    for _, count in df.filter(sample.chosen).groupBy("part").count().collect():
        assert abs(count - 30_000 / 7) < 300
    for requested, expected in ((0, 0), (1, 1), (9, 9), (50, 10)):
        small_df = spark.range(10)
        assert (
            small_df.filter(
                sample_exact(small_df, ["id"], lambda _: requested, seed=1).chosen
            ).count()
            == expected
        )


@pytest.mark.parametrize("every_nth_term", [1, 12])
def test_substring_search(spark, either_join, every_nth_term):
    rng = random.Random(2)
    sizes = [0, 1, 5, 20, 47, 48, 49, 130] * 5
    texts = ["".join(rng.choices("aab%é🚉", k=size)) for size in sizes] + [
        "a" * 200
    ] * 3
    text_offsets = ((text, rng.randrange(len(text) or 1) // 3) for text in texts)
    terms = {
        t[start : start + n]
        for t, start in text_offsets
        for n in (1, 3, 9, 47, 48, 49, 97, 500)
    } - {""}
    terms |= {term[:-1] + "z" for term in terms} | {texts[7][:48] + texts[7][60:108]}
    terms = sorted(terms)[::every_nth_term]
    terms_df = constant_table(spark, zip(terms), "term string")
    texts_df = constant_table(
        spark, [*enumerate(texts), (99, None)], "id int, text string"
    )
    matches = {
        term: [i for i, text in enumerate(texts) if term in text] for term in terms
    }

    expected_all = [(term, i) for term, ids in matches.items() for i in ids]
    assert collect_sorted(substrings.find_all_matches(terms_df, texts_df)) == sorted(
        expected_all
    )
    expected_top = [
        (term, i, rank)
        for term, ids in matches.items()
        for rank, i in enumerate(ids[:2], 1)
    ]
    assert collect_sorted(
        substrings.find_top_matches(terms_df, texts_df, ["id"], 2)
    ) == sorted(expected_top)


def test_connected_components_on_long_chains_and_large_star_graph(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    shuffled_nodes = random.Random(3).sample(range(5000, 8000), 3000)
    edges = [(i, i + 1) for i in range(2999)] + list(
        zip(shuffled_nodes, shuffled_nodes[1:])
    )
    edges += [(20_000, leaf) for leaf in range(10_000, 13_000)] + [(-5, -5), (1, 0)]
    edges_df = constant_table(spark, edges, "a bigint, b bigint").repartition(8)
    expected = [
        (node, root)
        for root in (0, 5000, 10_000)
        for node in range(root + 1, root + 3000)
    ]
    assert collect_sorted(connected_components(edges_df)) == [
        *expected,
        (20_000, 10_000),
    ]


def haversine_metres(a, b):
    lat_term = math.sin(math.radians(b[0] - a[0]) / 2) ** 2
    lon_term = math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    lon_term *= math.cos(math.radians(a[0])) * math.cos(math.radians(b[0]))
    return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(lat_term + lon_term))


def test_nearest_within_handles_dense_clusters_antimeridian_and_pole(spark):
    rng = random.Random(4)

    def make_cluster(latitude, longitude, stddev, n):
        coords = (
            (rng.gauss(latitude, stddev), rng.gauss(longitude, stddev))
            for _ in range(n)
        )
        return [(min(lat, 89.99999), (lon + 180) % 360 - 180) for lat, lon in coords]

    def make_points(lon_offset):
        coords = (
            make_cluster(40, 3 + lon_offset, 1e-5, 300)
            + make_cluster(40, 3, 0.02, 200)
            + [(0.0, 0.0)] * 99
        )
        coords += make_cluster(-10, 180, 0.004, 60) + [
            (89.997, rng.uniform(-180, 180)) for _ in range(30)
        ]
        return [(i % 2, i, *coord) for i, coord in enumerate(coords)]

    query_points = [*make_points(0), (0, 9999, 5.0, 5.0)]
    candidates = make_points(0.006)
    schema = "k int, id bigint, latitude double, longitude double"
    input_dfs = (
        constant_table(spark, rows, schema) for rows in (query_points, candidates)
    )
    result_df = nearest_within(*input_dfs, ["k"], 1000, points_per_cube=40)
    expected = []
    for key, query_id, *origin in query_points:
        distance, nearest_id = min(
            (haversine_metres(origin, coord), i)
            for k, i, *coord in candidates
            if k == key
        )
        in_radius = distance <= 1000
        expected.append(
            (query_id, nearest_id, pytest.approx(distance))
            if in_radius
            else (query_id, None, None)
        )
    assert collect_sorted(result_df, "id", "nearest.id", "distance_m") == expected
    assert Counter(nearest_id is None for _, nearest_id, _ in expected)[True] > 1


def test_releasing_staged_deletes_only_tables_staged_in_its_scope(spark):
    outer_df = stage(spark.range(3))
    with releasing_staged():
        (scoped_df,) = run_concurrently(spark, lambda: stage(outer_df))
        paths = scoped_df.inputFiles()
    assert (
        paths
        and not any(files.exists(spark, path) for path in paths)
        and outer_df.count() == 3
    )


def test_to_stars_preserves_connectivity_across_batches(spark):
    chain_batches = pa.table({"node": range(1, 400), "parent": range(399)}).to_batches(
        max_chunksize=25
    )
    star_batches = list(to_stars(chain_batches, max_links=50))
    assert len(star_batches) == 8
    components_df = connected_components(
        spark.createDataFrame(pa.Table.from_batches(star_batches)), 40
    )
    assert collect_sorted(components_df) == [(node, 0) for node in range(1, 400)]
