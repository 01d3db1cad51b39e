"""Jobs whose result is an order or a number of rows: exact sequences and counts."""

from __future__ import annotations

from itertools import groupby

import pytest

from tally.plans import building_blocks


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, sample_dirs):
    return sample_dirs[request.param]


def test_documents_sorted_by_year_title_and_id(spark, folder):
    rows = [tuple(r) for r in building_blocks.sort_multi_key_job(spark, folder).collect()]

    def place(row):
        show_id, title, year = row
        # Nulls come last in descending and first in ascending order.
        return (year is None, -(year or 0), title is not None, (title or "").encode(),
                show_id is not None, show_id or 0)
    assert len(rows) > 20 and rows == sorted(rows, key=place)


def test_committees_sorted_within_each_games(spark, folder):
    rows = building_blocks.sort_within_group_job(spark, folder).collect()
    groups = [(games, list(g)) for games, g in groupby(rows, key=lambda r: r.Games)]
    assert len(groups) == len({games for games, _ in groups}) > 1
    for _, group in groups:
        assert group == sorted(group, key=lambda r: (-r.total, r.NOC is not None, (r.NOC or "").encode()))


def test_limit_returns_exactly_the_asked_number(spark, folder):
    assert building_blocks.limit_rows_job(spark, folder).count() == 20
    assert building_blocks.limit_rows_job(spark, folder, 7).count() == 7
