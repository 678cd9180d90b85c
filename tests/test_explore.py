"""Tests for exploratory queries against hand-computed results."""

from tallyhouse.explore import feed, lines
from tests.support import make_feed_line, make_feed_rows, sorted_rows, write_tables


def test_label_counts_include_categories_without_descriptions(spark, tmp_path):
    rows = make_feed_rows(
        [make_feed_line(categories="Drinks;;Food;Drinks", descriptions="Hot")]
    )
    assert sorted_rows(
        feed.label_counts(spark, write_tables(tmp_path, feed_lines=rows))
    ) == [
        ("category", "Drinks", 2),
        ("category", "Food", 1),
        ("region", "North", 1),
    ]


def test_season_filter_wraps_across_year_boundary(spark, tmp_path):
    orders = [(month, 1, 1, f"2024-{month:02}-01", 1) for month in range(1, 13)]
    winter_df = lines.season_lines(
        spark, write_tables(tmp_path, order_detail=orders), 11, 2
    )
    assert [row[0] for row in sorted_rows(winter_df)] == [1, 2, 11, 12]
