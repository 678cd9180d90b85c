"""Tests comparing the generic operators with brute-force results on data with one hot key."""

import math
import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, groupby, pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.operators import pagerank
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.dedupe import first_per_key, last_per_key
from tallyhouse.operators.frames import create_dataframe
from tallyhouse.operators.itemsets import frequent_sets
from tallyhouse.operators.lists import explode_aligned
from tallyhouse.operators.merging import plan_merge
from tallyhouse.operators.ordering import Slices, number_items, number_rows
from tallyhouse.operators.ranges import explode_range
from tallyhouse.operators.ranking import (
    quantile,
    rank_all,
    top_per_group,
    compute_rank_counts,
)
from tallyhouse.operators.similarity import find_one_edit_pairs
from tests.support import add_row_ids, rows_of, sorted_rows

_random = random.Random(3)
ROWS = sorted(
    (_random.choice([5, 5, _random.randrange(40)]), position, _random.randrange(-3, 9))
    for position in _random.sample(range(-(2**50), 2**50), 400)
)
GROUPS = {key: list(rows) for key, rows in groupby(ROWS, lambda row: row[0])}


@pytest.fixture
def rows(large_spark):
    return create_dataframe(
        large_spark, ROWS, "key bigint, place bigint, value bigint"
    ).repartition(5)


@pytest.fixture(params=[Slices.of_result, Slices.of_table])
def slices(request, rows):
    return request.param(rows, ["key"], ["place"])


def expected_rank(key, value):
    return 1 + sum(other > value for _, _, other in GROUPS[key])


def test_row_numbers_are_consecutive_across_slices(rows):
    result_df = number_rows(rows, ["key", "place"], "number", start=2**40)
    assert sorted_rows(result_df) == [
        (row_number, *row) for row_number, row in enumerate(ROWS, 2**40)
    ]


def test_running_sums_accumulate_across_slices(slices):
    expected = [
        (*row, sum(r[2] for r in group[:count]), sum(r[2] for r in group))
        for group in GROUPS.values()
        for count, row in enumerate(group, 1)
    ]
    assert sorted_rows(slices.running_sums(value=col("value"))) == expected


def test_lag_crosses_slice_boundaries(slices):
    expected = [
        (*row, previous_row[2])
        for group in GROUPS.values()
        for previous_row, row in pairwise([(None, None, None), *group])
    ]
    assert sorted_rows(slices.with_previous("value", "previous")) == expected


def test_lag_skips_slices_emptied_by_join(large_spark, slices):
    first, *_, last = GROUPS[5]
    endpoints_df = create_dataframe(
        large_spark, [first[1:2], last[1:2]], "place bigint"
    )
    result_df = slices.join(endpoints_df, "place").with_previous("place", "previous")
    assert dict(rows_of(result_df.select("place", "previous"))) == {
        first[1]: None,
        last[1]: first[1],
    }


def test_ties_share_rank_and_are_kept_in_top_n(rows):
    expected = [
        (key, position, value, expected_rank(key, value))
        for key, position, value in ROWS
    ]
    ranked_df = rank_all(rows, ["key"], "value", "rank")
    assert sorted_rows(ranked_df.select(*rows.columns, "rank")) == expected
    top_df = top_per_group(rows, ["key"], "value", 2, "rank")
    assert sorted_rows(top_df) == [row for row in expected if row[3] <= 2]


def test_quantiles_are_exact(rows):
    probabilities = [Fraction(1, 100), Fraction(1, 2), Fraction(9, 10), Fraction(1)]
    expected = [
        (
            key,
            *(
                sorted(r[2] for r in group)[math.ceil(q * len(group)) - 1]
                for q in probabilities
            ),
        )
        for key, group in GROUPS.items()
    ]
    grouped = compute_rank_counts(rows, ["key"], "value").groupBy("key")
    assert (
        sorted_rows(grouped.agg(*(quantile("value", q) for q in probabilities)))
        == expected
    )


def test_first_and_last_per_key_follow_sort_order(rows):
    first_df = first_per_key(rows, ["key"], ["place"], F.count("*").alias("size"))
    assert sorted_rows(first_df) == [
        (*group[0], len(group)) for group in GROUPS.values()
    ]
    last_df = last_per_key(rows, ["key"], ["place"])
    assert sorted_rows(last_df) == [group[-1] for group in GROUPS.values()]


def test_explode_aligned_truncates_to_shortest_required_list(spark):
    lines_df = create_dataframe(
        spark, [("a; b ;c", "1;", "x")], "names string, counts string, notes string"
    )
    items_df = explode_aligned(
        lines_df, [], {"names": "name", "counts": "count"}, {"notes": "note"}
    )
    assert rows_of(items_df) == [(1, "a", "1", "x"), (2, "b", "", None)]


def test_explode_range_emits_every_value_across_chunks(spark):
    bounds = [(1, 0), (4, 4), (-2, 3), (1, 10)]
    df = create_dataframe(spark, bounds, "first bigint, last bigint")
    exploded_df = explode_range(df, col("first"), col("last"), "n", run_length=3)
    assert sorted_rows(exploded_df) == sorted(
        (a, b, n) for a, b in bounds for n in range(a, b + 1)
    )


def test_item_ids_are_consecutive_across_gaps_and_long_lines(large_spark):
    rng = random.Random(3)
    positions = [
        (line, n)
        for line in (-4, 7, 2**62)
        for n in range(1, 300)
        if rng.random() < 0.8
    ]
    items_df = create_dataframe(
        large_spark, rng.sample(positions, len(positions)), "line bigint, place bigint"
    )
    numbered_df = number_items(items_df, "line", "place", "id", start=10)
    assert sorted_rows(numbered_df) == [
        (item_id, *position) for item_id, position in enumerate(positions, 10)
    ]


def test_merge_labels_each_row_with_action(spark):
    target_df = create_dataframe(
        spark, [(1, "a"), (2, "b"), (3, "c")], "id bigint, value string"
    )
    changes_df = create_dataframe(
        spark, [(2, "b"), (3, "C"), (4, "d")], "id bigint, value string"
    )
    merge = plan_merge(target_df, changes_df, "id")
    assert sorted_rows(merge.with_actions(merge.rows())) == [
        (1, "a", "unchanged"),
        (2, "b", "unchanged"),
        (3, "C", "updated"),
        (4, "d", "inserted"),
    ]


def test_connected_components_handles_long_chains_and_hubs_across_partitions(spark):
    ids = random.Random(1).sample(range(-(2**60), 2**60), 600)
    chain = ids[:400]
    ring = ids[400:450]
    star = ids[450:]
    edges = [
        *pairwise(chain),
        *pairwise(ring + ring[:1]),
        *((star[0], node) for node in star),
    ]
    edges_df = create_dataframe(
        spark, edges + edges[:9], "a bigint, b bigint"
    ).repartition(8)
    expected = [
        (node, max(component))
        for component in (chain, ring, star)
        for node in sorted(component)[:-1]
    ]
    assert sorted_rows(connected_components(edges_df)) == sorted(expected)


def test_connected_components_converges_when_no_partition_holds_all_edges(large_spark):
    chain = random.Random(2).sample(range(1000), 40)
    edges_df = create_dataframe(
        large_spark, list(pairwise(chain)), "a bigint, b bigint"
    ).repartition(8)
    expected = [(node, max(chain)) for node in sorted(chain)[:-1]]
    assert sorted_rows(connected_components(edges_df)) == expected


def test_page_rank_matches_power_iteration_when_hubs_are_sharded(
    large_spark, monkeypatch
):
    monkeypatch.setattr(pagerank, "EDGES_PER_SHARD", 2)
    edges = [(0, target, target) for target in range(1, 8)] + [
        (1, 0, 1),
        (2, 3, 5),
        (3, 2, 1),
    ]
    weights = np.zeros((9, 9))
    for source, target, weight in edges:
        weights[source, target] = weight
    weights[weights.sum(axis=1) == 0] = 1
    expected = np.full(9, 1 / 9)
    for _ in range(7):
        expected = 0.2 / 9 + 0.8 * expected @ (
            weights / weights.sum(axis=1, keepdims=True)
        )

    edges_df = create_dataframe(
        large_spark, edges, "source bigint, target bigint, weight bigint"
    )
    scores_df = pagerank.page_rank(
        large_spark.range(9).toDF("node"), edges_df, iterations=7, damping=0.8
    )
    assert [score for _, score in sorted_rows(scores_df)] == pytest.approx(
        expected, rel=1e-12
    )


@pytest.mark.parametrize("huge_baskets", [3, 9])
def test_frequent_itemset_counts_are_exact_with_large_baskets(spark, huge_baskets):
    rng = random.Random(5)
    baskets = [rng.sample(range(8), rng.randint(1, 5)) for _ in range(60)]
    baskets += [list(range(i, 9 + 2 * i)) for i in range(huge_baskets)]
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    df = create_dataframe(spark, basket_items, "basket bigint, item bigint")
    for size, itemsets_df in enumerate(
        frequent_sets(df, 6, max_size=4, ordinary_size=5), 1
    ):
        counts = Counter(
            itemset
            for basket in baskets
            for itemset in combinations(sorted(basket), size)
        )
        expected = sorted(
            (items, count) for items, count in counts.items() if count >= 6
        )
        assert expected
        assert (
            sorted(
                (tuple(sorted(items)), count) for *items, count in rows_of(itemsets_df)
            )
            == expected
        )


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, a in enumerate(source, 1):
        previous_row, row = row, [i]
        for j, b in enumerate(target):
            row.append(
                min(previous_row[j] + (a != b), previous_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def test_one_edit_pairs_match_brute_force(large_spark):
    alphabet = ["a", "é", "\N{MATHEMATICAL BOLD CAPITAL A}"]
    words = [
        "".join(chars)
        for size in (1, 2, 3, 4)
        for chars in product(alphabet, repeat=size)
    ]
    base = "".join(random.Random(4).choices(alphabet, k=150))
    words += [
        base,
        base[1:],
        base + "z",
        base[:75] + "z" + base[76:],
        base[:74] + "z" + base[74:],
    ]
    keyed_words = [(1, word) for word in words] + [(2, "a"), (2, "ééé")]
    df = create_dataframe(
        large_spark, add_row_ids(keyed_words), "id bigint, key bigint, word string"
    )
    expected = [
        (1, a, b) for a, b in combinations(sorted(words), 2) if edit_distance(a, b) == 1
    ]
    assert sorted_rows(find_one_edit_pairs(df, ["key"], "word", "id")) == expected


def test_one_edit_pairs_include_edits_at_end_of_long_strings(spark):
    prefix = "abé" * 50_000
    texts = [prefix + "xy", prefix + "x", prefix + "yx"]
    df = create_dataframe(
        spark,
        add_row_ids((1, text) for text in texts),
        "id long, key long, word string",
    )
    pairs = sorted_rows(find_one_edit_pairs(df, ["key"], "word", "id"))
    assert [(a[len(prefix) :], b[len(prefix) :]) for _, a, b in pairs] == [
        ("x", "xy"),
        ("x", "yx"),
    ]
