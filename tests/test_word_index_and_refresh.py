"""Phrases found in the stored word index; runs of the suggestion store."""

import datetime as dt
import os

import pytest

from trailmap.plans.refresh import current_decision, current_suggestions, refresh_suggestions
from trailmap.plans.word_index import build_word_index, places_of_phrase


def test_phrases_are_found_in_the_stored_index(spark, tmp_out):
    lines = [
        ("a", 2, 1, "to be  or"), ("a", 1, 9, "Be that"), ("a", 2, 2, "not to\tbe"), ("a", 3000, 3, "to be to be"),
        ("a", 4000, 4, None), ("b", 1, 5, " \r"), ("b", 2, 6, "be to"), ("b", -7, 7, "not to"), (None, 1, 8, "to be"),
    ]
    df = spark.createDataFrame(lines, "doc_name string, line_no int, line_id long, line string")
    index = build_word_index(spark, df, os.path.join(tmp_out, "index"))

    def places(phrase):
        return sorted(map(tuple, places_of_phrase(index, phrase).collect()))

    # a: Be that to be or not to be to be to be; b: not to be to
    assert places("to be") == [("a", 2), ("a", 6), ("a", 8), ("a", 10), ("b", 1)]
    assert places(" to be\nto ") == [("a", 6), ("a", 8), ("b", 1)]
    assert places("be to be to be") == [("a", 7)]
    assert places("not") == [("a", 5), ("b", 0)] and places("not be") == places("absent") == []
    with pytest.raises(ValueError):
        places_of_phrase(index, " \t")


def basket(number, month, items):
    time = dt.datetime(2026, month, 3)
    return [(100 * number + i, number, i, item, time) for i, item in enumerate(items)]


def test_refresh_publishes_the_better_model_and_survives_a_stop(spark, tmp_out):
    schema = "row_id long, basket_id long, line_no int, item_code string, sold_at timestamp"
    store = os.path.join(tmp_out, "store")

    def run(rows):
        return refresh_suggestions(spark, spark.createDataFrame(rows, schema), store, "2026-05-01", "2026-06-01", 1)

    assert current_suggestions(spark, store) is None

    learned = basket(1, 4, "ab") + basket(2, 5, "ac") + basket(3, 5, "ac")
    # The newer model suggests c after a, the older one b.
    run(learned + basket(4, 6, "ab") + [(999, 4, 9, None, dt.datetime(2026, 6, 3))])
    assert current_decision(spark, store).collect() == [(1, 0, 1, "old")]
    assert current_suggestions(spark, store).collect() == [("old", "a", 1, "b", 1.0)]
    assert spark.read.parquet(f"{store}/run-000001/no_item").count() == 1

    # A run that was stopped before its decision leaves the first one current.
    spark.range(1).write.parquet(f"{store}/run-000002/suggestions")
    assert current_suggestions(spark, store).first().model == "old"
    copies = basket(5, 7, "ac")
    run(learned + copies + copies)
    assert current_decision(spark, store).collect() == [(0, 1, 1, "new")]
    assert current_suggestions(spark, store).collect() == [("new", "a", 1, "c", 2 / 3)]
    assert sorted(os.listdir(store))[-1] == "run-000003"

    # Without later baskets neither model hits, and the newer one is published.
    assert run(learned).first().model == "new"
