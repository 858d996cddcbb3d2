"""Numbered pages of a table, and reading a database table in even key ranges."""

import uuid

import pytest

from dinerflow.plans import page_export


def clustered(n):
    """Ids with wide gaps between dense clusters."""
    return [(i // 100) * 10**9 + i % 100 for i in range(n)]


def table(spark, ids):
    return spark.createDataFrame([(i, f"text {i}" if i % 3 else None) for i in reversed(ids)], "Id long, Text string").repartition(7)


def test_pages_are_full_and_in_order(spark, tmp_dir):
    ids, area = clustered(1050), tmp_dir + "/pages"
    page_export.export_pages(table(spark, ids), area, size=100)
    for page in (1, 6, 11):
        got = page_export.read_page(spark, area, page)
        assert [r.Id for r in got.collect()] == ids[100 * (page - 1) : 100 * page] and len(got.inputFiles()) == 1
    assert page_export.read_page(spark, area, 12).count() == 0
    index = sorted(map(tuple, page_export.page_index(spark, area).collect()))
    assert index == [(p + 1, ids[100 * p], ids[min(1049, 100 * p + 99)], min(100, 1050 - 100 * p)) for p in range(11)]


def test_an_export_is_replaced_as_a_whole(spark, tmp_dir, monkeypatch):
    area = tmp_dir + "/pages"
    with pytest.raises(FileNotFoundError):
        page_export.read_pages(spark, area)
    page_export.export_pages(table(spark, range(25)), area, size=10)
    before = sorted(map(tuple, page_export.read_pages(spark, area).collect()), key=str)
    assert len(before) == 25
    with monkeypatch.context() as broken:  # stopped after its pages, before it is finished
        broken.setattr(page_export.F, "current_timestamp", lambda: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            page_export.export_pages(table(spark, range(5)), area, size=10)
    assert sorted(map(tuple, page_export.read_pages(spark, area).collect()), key=str) == before
    page_export.export_pages(table(spark, range(5)), area, size=10)
    assert page_export.read_pages(spark, area).count() == 5 and page_export.read_page(spark, area, 2).count() == 0
    page_export.export_pages(table(spark, range(5)).limit(0), area, size=10)
    assert page_export.read_pages(spark, area).count() == 0
