"""Keyset paging through tied timestamps, and the late row it misses."""

import datetime as dt

from quill.operators import extract

T0, T1, T2 = dt.datetime(2026, 2, 1, 8), dt.datetime(2026, 2, 1, 9), dt.datetime(2026, 2, 1, 10)


def _rows(spark, rows):
    return spark.createDataFrame([(i, t) for t, i in rows], "id long, created_at timestamp")


def test_pages_through_ties(spark):
    df = _rows(spark, [(T1, 5), (T1, 7), (T1, 9), (T2, 2)])
    cursor = extract.ORIGIN
    pages = []
    while True:
        page = extract.next_page(df, cursor, 2)
        ids = [r.id for r in page.collect()]
        cursor, n = extract.advance_cursor(page, cursor)
        if not n:
            break
        pages.append(ids)
    assert pages == [[5, 7], [9, 2]]
    late = _rows(spark, [(T1, 5), (T1, 7), (T1, 9), (T2, 2), (T0, 10)])
    assert extract.next_page(late, cursor, 2).count() == 0
    assert extract.advance_cursor(extract.next_page(late, cursor, 2), cursor) == (cursor, 0)


def test_distributed_pages_match_the_walk(spark):
    df = _rows(spark, [(T1, 5), (T1, 7), (T1, 9), (T2, 2), (T0, 10)])
    got = {r.id: (r.page, r.position) for r in extract.keyset_pages(df, 2).collect()}
    assert got == {10: (1, 1), 5: (1, 2), 7: (2, 1), 9: (2, 2), 2: (3, 1)}
