"""Visits around midnight and over several days; methods on stored arrays."""

import datetime as dt

import pytest

from trailmap.plans import jobs, visits


def test_visits_run_on_past_midnight(spark):
    minutes = [0, 30, 61, 1430, 1445, 1470, 2000, 2910, 2935, 2960, 5000]
    start = dt.datetime(2026, 3, 1)
    rows = [(i, 7, start + dt.timedelta(minutes=m), f"p{i}") for i, m in enumerate(minutes)]
    # One visit over three days: a view every 25 minutes.
    rows += [(100 + i, 8, start + dt.timedelta(minutes=25 * i), None if i == 0 else "x") for i in range(150)]
    rows += [rows[3], (999, None, start, "anonymous")]
    views = spark.createDataFrame(rows, "view_id long, visitor_id long, viewed_at timestamp, page_type string")
    placed = visits.views_in_visits(views)
    found = {r.view_id: (r.visit_no, r.position) for r in placed.collect()}
    assert [found[i] for i in range(11)] == [(1, 0), (1, 1), (2, 0), (3, 0), (3, 1), (3, 2), (4, 0), (5, 0), (5, 1), (5, 2), (6, 0)]
    assert [found[100 + i] for i in range(150)] == [(1, i) for i in range(150)] and len(found) == 161
    whole = visits.visits_of(placed).where("visitor_id = 8").first()
    assert (whole.views, whole.entry_page, whole.exit_page) == (150, None, "x")
    assert visits.visits_of(visits.views_in_visits(views.limit(0))).count() == 0


def test_methods_on_stored_arrays(spark):
    stored = spark.createDataFrame([(["a", None, " b", "", "a"],), (None,), ([],)], "items array<string>")
    counts = {(r.item, r.neighbor): r.cnt for r in jobs.sequence_frequencies(stored, "items", "Stripe", 2).collect()}
    assert counts == {("a", " b"): 1, ("a", ""): 1, (" b", ""): 1, (" b", "a"): 1, ("", "a"): 1}
    with pytest.raises(ValueError):
        jobs.sequence_frequencies(stored, "items", "Stripe", 0)
    with pytest.raises(ValueError):
        jobs.sequence_frequencies(stored, "items", "Other")
