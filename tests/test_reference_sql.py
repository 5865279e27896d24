"""Every query with a reference statement in SQL gives the same rows on DuckDB."""

import os

import pytest
from pyspark.sql import functions as F

from tests.compare import duck, same_rows
from trailmap.plans import baskets, clicks, jobs, orders, refresh, stripe_store, suggestions, text, visits, word_index
from trailmap.plans import reference_sql as sql

CASES = {
    "basket_line_pairs": (jobs.basket_line_pair_frequencies, sql.PAIR_FREQUENCIES),
    "basket_line_relative": (jobs.basket_line_relative_frequencies, sql.PAIR_FREQUENCIES),
    "item_popularity": (jobs.item_popularity, sql.ITEM_POPULARITY),
    "basket_pairs": (baskets.basket_pair_frequencies, sql.BASKET_PAIR_FREQUENCIES),
    "next_item_top_k": (baskets.next_item_top_k, sql.NEXT_ITEM_TOP_K),
    "next_item_hit_rate": (baskets.next_item_hit_rate, sql.NEXT_ITEM_HIT_RATE),
    "next_item_refresh": (refresh.next_item_refresh_job, sql.NEXT_ITEM_REFRESH),
    "similar_items": (stripe_store.similar_items, sql.SIMILAR_ITEMS),
    "word_index": (word_index.word_index_build, sql.WORD_INDEX),
    "share_drift": (baskets.basket_share_drift, sql.BASKET_SHARE_DRIFT),
    "visitor_suggestions": (suggestions.visitor_suggestions, sql.VISITOR_SUGGESTIONS),
    "pair_counts": (baskets.pair_counts, sql.BASKET_PAIR_COUNTS),
    "marginals": (baskets.marginals, sql.BASKET_MARGINALS),
    "anchor_fanout": (baskets.anchor_fanout, sql.BASKET_ANCHOR_FANOUT),
    "basket_profile": (baskets.basket_sequence_profile, sql.BASKET_SEQUENCE_PROFILE),
    "frequent_pairs": (baskets.approx_frequent_pairs, sql.APPROX_FREQUENT_PAIRS),
    "cluster_by_item": (baskets.cluster_by_item, sql.CLUSTER_BY_ITEM),
    "click_pairs": (clicks.click_pair_frequencies, sql.CLICK_PAIR_FREQUENCIES),
    "page_transitions": (clicks.page_transition_frequencies, sql.PAGE_TRANSITION_FREQUENCIES),
    "visitor_paths": (clicks.unusual_visitor_paths, sql.UNUSUAL_VISITOR_PATHS),
    "product_views": (clicks.product_view_frequencies, sql.PRODUCT_VIEW_FREQUENCIES),
    "listing_until_repeat": (clicks.neighbors_until_repeat, sql.NEIGHBORS_UNTIL_REPEAT),
    "listing_window": (clicks.neighbors_window, sql.NEIGHBORS_WINDOW),
    "listing_halt": (clicks.neighbors_halt_on_repeat, sql.NEIGHBORS_HALT_ON_REPEAT),
    "click_profile": (clicks.click_history_profile, sql.CLICK_HISTORY_PROFILE),
    "word_count": (text.word_count, sql.WORD_COUNT),
    "document_word_count": (text.document_word_count, sql.DOCUMENT_WORD_COUNT),
    "document_keywords": (text.document_keywords, sql.DOCUMENT_KEYWORDS),
    "text_phrases": (text.text_phrases, sql.TEXT_PHRASES),
    "visits": (visits.visits_build, sql.VISITS),
    "text_pairs": (text.text_pair_frequencies, sql.TEXT_PAIR_FREQUENCIES),
    "text_window": (text.text_window_pairs, sql.TEXT_WINDOW_PAIRS),
    "next_word": (text.next_word_frequencies, sql.NEXT_WORD_FREQUENCIES),
    "next_word_top_k": (text.next_word_top_k, sql.NEXT_WORD_TOP_K),
    "document_window": (text.document_window_pairs, sql.DOCUMENT_WINDOW_PAIRS),
    "top_words": (text.approx_top_words, sql.APPROX_TOP_WORDS),
    "line_fanout": (text.line_fanout_profile, sql.LINE_FANOUT_PROFILE),
    "write_counts": (text.write_counts, sql.WRITE_COUNTS),
    "order_pairs": (orders.order_part_pair_frequencies, sql.ORDER_PART_PAIR_FREQUENCIES),
    "events_by_method": (orders.event_type_frequencies_by_method,
                         sql.EVENT_TYPE_FREQUENCIES_BY_METHOD),
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    path = os.path.join(data_dir, request.param)
    return path, duck(path)


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference(spark, tables, name):
    path, con = tables
    query, statement = CASES[name]
    same_rows(query(spark, path).collect(), con.sql(statement).fetchall())


def _entries(df):
    return df.select("item", F.explode("stripe").alias("neighbor", "value"))


def _positions(key, col):
    return lambda df: df.select(key, F.posexplode(col)).select(
        key, F.col("pos").cast("long"), "col"
    )


def _shares(statement):
    return f"SELECT item, neighbor, rel_freq FROM ({statement})"


def _seq_positions(statement):
    return f"SELECT seq, CAST(pos AS BIGINT), item FROM ({statement})"


FLATTENED = {
    "basket_stripes": (baskets.basket_stripe_frequencies, _entries,
                       _shares(sql.BASKET_WINDOW_FREQUENCIES)),
    "basket_hybrid": (baskets.basket_hybrid_frequencies, _entries,
                      _shares(sql.BASKET_HALT_FREQUENCIES)),
    "click_window_stripes": (clicks.click_window_stripes, _entries,
                             _shares(sql.CLICK_WINDOW_FREQUENCIES)),
    "click_hybrid_stripes": (clicks.click_hybrid_stripes, _entries,
                             _shares(sql.CLICK_HALT_FREQUENCIES)),
    "to_stripes": (clicks.to_stripes, _entries, _shares(sql.CLICK_PAIR_FREQUENCIES)),
    "text_hybrid_stripes": (text.text_hybrid_stripes, _entries,
                            _shares(sql.TEXT_HALT_FREQUENCIES)),
    "order_stripes": (orders.order_part_stripes, _entries,
                      _shares(sql.ORDER_PART_WINDOW_FREQUENCIES)),
    "order_hybrid": (orders.order_part_hybrid_stripes, _entries,
                     _shares(sql.ORDER_PART_HALT_FREQUENCIES)),
    "line_stripes": (jobs.basket_line_stripe_frequencies, _entries,
                     _shares(sql.BASKET_LINE_WINDOW_FREQUENCIES)),
    "line_hybrid": (jobs.basket_line_hybrid_frequencies, _entries,
                    _shares(sql.BASKET_LINE_HALT_FREQUENCIES)),
    "order_sequences": (orders.sequences_from_rows, _positions("seq_id", "items"),
                        _seq_positions(sql.ORDER_POSITIONS)),
    "basket_sequences": (baskets.basket_sequences_build, _positions("basket_id", "items"),
                         _seq_positions(sql.BASKET_POSITIONS)),
    "click_sequences": (clicks.click_sequences_build, _positions("visitor_id", "pages"),
                        _seq_positions(sql.CLICK_POSITIONS)),
}


@pytest.mark.parametrize("name", sorted(FLATTENED))
def test_flattened_query_matches_reference(spark, tables, name):
    path, con = tables
    query, flatten, statement = FLATTENED[name]
    same_rows(flatten(query(spark, path)).collect(), con.sql(statement).fetchall())


def test_distinct_neighbor_estimates_within_bounds(spark, tables):
    path, con = tables
    exact = {
        r[0]: r[1]
        for r in con.sql(
            f"SELECT item, distinct_neighbors FROM ({sql.BASKET_ANCHOR_FANOUT}) "
            "WHERE distinct_neighbors > 0"
        ).fetchall()
    }
    est = {r.item: r.distinct_est for r in baskets.approx_distinct_neighbors(spark, path).collect()}
    assert set(est) == set(exact)
    errors = [abs(est[k] - exact[k]) / exact[k] for k in exact]
    assert max(errors) <= 0.25
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
