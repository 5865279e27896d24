"""Reference statements of the queries in SQL (DuckDB dialect).

They restate each query independently of the Spark plans, as a self-join of
numbered positions: ``b`` follows anchor ``a`` in the same sequence when
``b.pos > a.pos`` and the rule's predicate holds. The tests run them on
DuckDB over the same Parquet tables (registered as views under their table
names) and compare the results with the Spark queries.
"""

from __future__ import annotations

# Characters that separate whitespace pieces (space, tab, LF, VT, FF, CR), as a
# DuckDB string expression, and the same set as a regular-expression class.
_WS_CHARS = "chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"
_WS_CLASS = r"[ \t\n\x0B\f\r]"
# Word characters: anything but space, tab, LF, CR and form feed.
_WORD = r"[^ \t\n\r\f]+"
_LINE_BREAK = r"\r\n|\r|\n"

# -- sequence sources: each yields pos(seq, pos, item) -----------------------

BASKET_POSITIONS = """
SELECT basket_id AS seq, item_code AS item,
       row_number() OVER (PARTITION BY basket_id ORDER BY line_no, row_id) - 1 AS pos
FROM (SELECT DISTINCT row_id, basket_id, line_no, item_code FROM basket_rows
      WHERE item_code IS NOT NULL AND basket_id IS NOT NULL)
"""


def _click_positions(item: str) -> str:
    return f"""
SELECT visitor_id AS seq, {item} AS item,
       row_number() OVER (PARTITION BY visitor_id ORDER BY viewed_at, view_id) - 1 AS pos
FROM (SELECT DISTINCT view_id, visitor_id, viewed_at, {item} FROM page_views
      WHERE visitor_id IS NOT NULL AND {item} IS NOT NULL)
"""


CLICK_POSITIONS = _click_positions("page_type")
PRODUCT_VIEW_POSITIONS = _click_positions("product_code")

ORDER_POSITIONS = """
SELECT l_orderkey AS seq, CAST(l_partkey AS VARCHAR) AS item,
       row_number() OVER (PARTITION BY l_orderkey
                          ORDER BY l_linenumber NULLS FIRST, l_partkey NULLS FIRST) - 1 AS pos
FROM lineitem WHERE l_partkey IS NOT NULL AND l_orderkey IS NOT NULL
"""

EVENT_POSITIONS = """
SELECT user_id AS seq, event_type AS item,
       row_number() OVER (PARTITION BY user_id
                          ORDER BY ts NULLS FIRST, event_id NULLS FIRST, event_type) - 1 AS pos
FROM events WHERE user_id IS NOT NULL AND event_type IS NOT NULL
"""


def _text_positions(table: str, key: str, text: str) -> str:
    return f"""
SELECT seq, toks[p] AS item, p - 1 AS pos
FROM (SELECT seq, toks, generate_subscripts(toks, 1) AS p
      FROM (SELECT {key} || ':' || sub AS seq, regexp_extract_all(ln, '{_WORD}') AS toks
            FROM (SELECT {key}, unnest(string_split_regex({text}, '{_LINE_BREAK}')) AS ln,
                         generate_subscripts(string_split_regex({text}, '{_LINE_BREAK}'), 1) AS sub
                  FROM {table} WHERE {text} IS NOT NULL)))
"""


TEXT_LINE_POSITIONS = _text_positions("text_lines", "line_id", "line")
DOCUMENT_POSITIONS = _text_positions("documents", "doc_id", "text")

WHITESPACE_TOKENS = f"""
CASE WHEN line <> '' AND rtrim(line, {_WS_CHARS}) = '' THEN []::VARCHAR[]
     ELSE string_split_regex(rtrim(line, {_WS_CHARS}), '{_WS_CLASS}') END
"""

SPACE_TOKENS = """
CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[]
     ELSE string_split(rtrim(line, ' '), ' ') END
"""


def _line_positions(tokens: str) -> str:
    return f"""
SELECT seq, toks[p] AS item, p - 1 AS pos
FROM (SELECT seq, toks, generate_subscripts(toks, 1) AS p
      FROM (SELECT line_id AS seq, {tokens} AS toks FROM basket_lines WHERE line IS NOT NULL))
"""


BASKET_LINE_WHITESPACE_POSITIONS = _line_positions(WHITESPACE_TOKENS)
BASKET_LINE_SPACE_POSITIONS = _line_positions(SPACE_TOKENS)

# -- neighbor rules -----------------------------------------------------------

UNTIL_REPEAT = "(a.nxt IS NULL OR b.pos < a.nxt)"
HALT_ON_REPEAT = UNTIL_REPEAT + " AND (a.halt IS NULL OR a.pos <= a.halt)"


def window_rule(w: int) -> str:
    return f"b.pos <= a.pos + {int(w)}"


WINDOW3 = window_rule(3)
NEXT_ONE = window_rule(1)


def _numbered(positions: str) -> str:
    return f"""
pos AS ({positions}),
nx AS (SELECT seq, pos, item, lead(pos) OVER (PARTITION BY seq, item ORDER BY pos) AS nxt FROM pos),
hx AS (SELECT *, min(CASE WHEN nxt IS NOT NULL THEN pos END) OVER (PARTITION BY seq) AS halt
       FROM nx)
"""


def pairs_sql(positions: str, rule: str) -> str:
    """``seq, pos, item, neighbor``: one row per co-occurrence."""
    return f"""
WITH {_numbered(positions)}
SELECT a.seq, a.pos, a.item, b.item AS neighbor
FROM hx a JOIN hx b ON a.seq = b.seq AND b.pos > a.pos AND {rule}
"""


def frequencies_sql(positions: str, rule: str) -> str:
    """``item, neighbor, cnt, total, rel_freq``."""
    return f"""
WITH {_numbered(positions)},
counts AS (SELECT a.item, b.item AS neighbor, count(*) AS cnt
           FROM hx a JOIN hx b ON a.seq = b.seq AND b.pos > a.pos AND {rule}
           GROUP BY a.item, b.item),
tot AS (SELECT item, CAST(sum(cnt) AS BIGINT) AS total FROM counts GROUP BY item)
SELECT item, neighbor, CAST(cnt AS BIGINT) AS cnt, total, cnt / total AS rel_freq
FROM counts JOIN tot USING (item)
"""


def top_k_sql(positions: str, rule: str, k: int) -> str:
    """``item, rank, neighbor, rel_freq``: best ``k`` neighbors by share."""
    return f"""
SELECT item, CAST(rk AS INTEGER) AS rank, neighbor, rel_freq
FROM (SELECT *, row_number() OVER (PARTITION BY item ORDER BY rel_freq DESC, neighbor) AS rk
      FROM ({frequencies_sql(positions, rule)}))
WHERE rk <= {int(k)}
"""


def listing_sql(positions: str, rule: str, seq_name: str) -> str:
    return f"""
SELECT seq AS {seq_name}, CAST(pos AS INTEGER) AS pos, item, neighbor
FROM ({pairs_sql(positions, rule)})
"""


def word_count_sql(table: str, text: str) -> str:
    return f"""
SELECT word, CAST(count(*) AS BIGINT) AS cnt
FROM (SELECT unnest(regexp_extract_all({text}, '{_WORD}')) AS word
      FROM {table} WHERE {text} IS NOT NULL)
GROUP BY word
"""


# -- queries over basket lines --------------------------------------------------

PAIR_FREQUENCIES = frequencies_sql(BASKET_LINE_WHITESPACE_POSITIONS, UNTIL_REPEAT)
BASKET_LINE_WINDOW_FREQUENCIES = frequencies_sql(BASKET_LINE_SPACE_POSITIONS, WINDOW3)
BASKET_LINE_HALT_FREQUENCIES = frequencies_sql(BASKET_LINE_SPACE_POSITIONS, HALT_ON_REPEAT)
ITEM_POPULARITY = word_count_sql("basket_lines", "line")
FREQUENCIES_BY_METHOD = f"""
SELECT 'PairCoocur' AS method, * FROM ({PAIR_FREQUENCIES})
UNION ALL SELECT 'Stripe' AS method, * FROM ({BASKET_LINE_WINDOW_FREQUENCIES})
UNION ALL SELECT 'Hybrid' AS method, * FROM ({BASKET_LINE_HALT_FREQUENCIES})
"""

# -- queries over basket rows ---------------------------------------------------

BASKET_PAIR_FREQUENCIES = frequencies_sql(BASKET_POSITIONS, UNTIL_REPEAT)
BASKET_WINDOW_FREQUENCIES = frequencies_sql(BASKET_POSITIONS, WINDOW3)
BASKET_HALT_FREQUENCIES = frequencies_sql(BASKET_POSITIONS, HALT_ON_REPEAT)
NEXT_ITEM_TOP_K = top_k_sql(BASKET_POSITIONS, UNTIL_REPEAT, 5)

BASKET_PAIR_COUNTS = f"""
SELECT item, neighbor, cnt FROM ({BASKET_PAIR_FREQUENCIES})
"""

BASKET_MARGINALS = f"""
SELECT DISTINCT item, total FROM ({BASKET_PAIR_FREQUENCIES})
"""

BASKET_ANCHOR_FANOUT = f"""
WITH occ AS (SELECT item, CAST(count(*) AS BIGINT) AS occurrences,
                    CAST(count(DISTINCT seq) AS BIGINT) AS baskets
             FROM ({BASKET_POSITIONS}) GROUP BY item),
pr AS (SELECT item, CAST(count(*) AS BIGINT) AS total,
              CAST(count(DISTINCT neighbor) AS BIGINT) AS distinct_neighbors
       FROM ({pairs_sql(BASKET_POSITIONS, UNTIL_REPEAT)}) GROUP BY item)
SELECT item, occurrences, baskets, coalesce(total, 0) AS total,
       coalesce(distinct_neighbors, 0) AS distinct_neighbors
FROM occ LEFT JOIN pr USING (item)
"""


def _profile_counts(positions: str) -> str:
    return f"""
WITH {_numbered(positions)},
per AS (SELECT seq, count(*) AS n, bool_or(nxt IS NOT NULL) AS rep FROM nx GROUP BY seq)
SELECT CAST((SELECT count(*) FROM per) AS BIGINT) AS sequences,
       CAST((SELECT coalesce(sum(n), 0) FROM per) AS BIGINT) AS positions,
       CAST((SELECT max(n) FROM per) AS INTEGER) AS longest,
       CAST((SELECT count(*) FROM per WHERE rep) AS BIGINT) AS with_repeat,
       CAST((SELECT count(*) FROM hx a JOIN hx b
             ON a.seq = b.seq AND b.pos > a.pos AND {UNTIL_REPEAT}) AS BIGINT) AS until_repeat,
       CAST((SELECT count(*) FROM hx a JOIN hx b
             ON a.seq = b.seq AND b.pos > a.pos AND {WINDOW3}) AS BIGINT) AS window3,
       CAST((SELECT count(*) FROM hx a JOIN hx b
             ON a.seq = b.seq AND b.pos > a.pos AND {HALT_ON_REPEAT}) AS BIGINT) AS halt_on_repeat
"""


BASKET_SEQUENCE_PROFILE = f"""
SELECT sequences AS baskets, positions, longest, with_repeat, until_repeat, window3, halt_on_repeat
FROM ({_profile_counts(BASKET_POSITIONS)})
"""

APPROX_FREQUENT_PAIRS = f"""
SELECT item, neighbor, cnt AS cnt_est
FROM ({BASKET_PAIR_COUNTS})
WHERE cnt >= 0.0005 * (SELECT sum(cnt) FROM ({BASKET_PAIR_COUNTS}))
"""

CLUSTER_BY_ITEM = f"""
SELECT item, CAST(1 AS INTEGER) AS n_shards, CAST(count(*) AS BIGINT) AS n_rows,
       true AS in_order
FROM ({BASKET_PAIR_COUNTS}) GROUP BY item
"""

BASKET_SHARE_DRIFT = f"""
WITH {_numbered(BASKET_POSITIONS)},
late AS (SELECT basket_id AS seq, min(sold_at) >= TIMESTAMP '2026-04-01' AS late
         FROM basket_rows WHERE item_code IS NOT NULL GROUP BY basket_id),
counts AS (SELECT a.item, b.item AS neighbor, count(*) FILTER (NOT late) AS bef, count(*) FILTER (late) AS aft
           FROM hx a JOIN hx b ON a.seq = b.seq AND b.pos > a.pos AND {UNTIL_REPEAT} JOIN late ON a.seq = late.seq
           GROUP BY a.item, b.item),
tot AS (SELECT item, CAST(sum(bef) AS BIGINT) AS tb, CAST(sum(aft) AS BIGINT) AS ta FROM counts GROUP BY item)
SELECT item, tb, ta, CASE WHEN tb > 0 AND ta > 0 THEN sum(abs(bef / tb - aft / ta)) / 2 END AS distance
FROM counts JOIN tot USING (item) GROUP BY item, tb, ta
"""

VISITOR_SUGGESTIONS = f"""
WITH shares AS ({BASKET_PAIR_FREQUENCIES}),
views AS (SELECT visitor_id, product_code, viewed_at, view_id FROM page_views
          WHERE visitor_id IS NOT NULL AND product_code IS NOT NULL),
latest AS (SELECT DISTINCT ON (visitor_id) visitor_id, product_code AS last_product
           FROM views ORDER BY visitor_id, viewed_at DESC, view_id DESC),
ranked AS (SELECT visitor_id, last_product, neighbor, rel_freq,
                  row_number() OVER (PARTITION BY visitor_id ORDER BY rel_freq DESC, neighbor) AS rk
           FROM latest JOIN shares ON item = last_product
           WHERE NOT EXISTS (SELECT 1 FROM views v WHERE v.visitor_id = latest.visitor_id AND v.product_code = neighbor))
SELECT visitor_id, CAST(rk AS INTEGER) AS rank, last_product, neighbor AS suggestion, rel_freq AS share
FROM ranked WHERE rk <= 5
"""

NEXT_ITEM_HIT_RATE = f"""
WITH kept AS (SELECT DISTINCT row_id, basket_id, line_no, item_code, sold_at FROM basket_rows
              WHERE item_code IS NOT NULL AND basket_id IS NOT NULL),
bt AS (SELECT basket_id, min(sold_at) < TIMESTAMP '2026-06-01 00:00:00' AS train
       FROM kept GROUP BY basket_id),
pos AS (SELECT basket_id AS seq, item_code AS item, train,
               row_number() OVER (PARTITION BY basket_id ORDER BY line_no, row_id) - 1 AS pos
        FROM kept JOIN bt USING (basket_id)),
nx AS (SELECT *, lead(pos) OVER (PARTITION BY seq, item ORDER BY pos) AS nxt FROM pos),
tc AS (SELECT a.item, b.item AS neighbor, count(*) AS cnt
       FROM nx a JOIN nx b ON a.seq = b.seq AND b.pos > a.pos AND {UNTIL_REPEAT}
       WHERE a.train GROUP BY a.item, b.item),
best AS (SELECT item, neighbor FROM
         (SELECT *, row_number() OVER (PARTITION BY item ORDER BY cnt DESC, neighbor) AS rk
          FROM tc) WHERE rk <= 5),
cov AS (SELECT DISTINCT item FROM tc),
cases AS (SELECT a.item, b.item AS neighbor FROM pos a JOIN pos b
          ON a.seq = b.seq AND b.pos = a.pos + 1 WHERE NOT a.train),
tagged AS (SELECT c.item, c.neighbor, v.item IS NOT NULL AS covered, k.item IS NOT NULL AS hit
           FROM cases c LEFT JOIN cov v ON c.item = v.item
           LEFT JOIN best k ON c.item = k.item AND c.neighbor = k.neighbor),
agg AS (SELECT CAST(count(*) FILTER (WHERE covered) AS BIGINT) AS cases,
               CAST(count(*) FILTER (WHERE covered AND hit) AS BIGINT) AS hits,
               CAST(count(*) FILTER (WHERE NOT covered) AS BIGINT) AS uncovered FROM tagged)
SELECT cases, hits, uncovered, CASE WHEN cases > 0 THEN hits / cases END AS hit_rate FROM agg
"""

NEXT_ITEM_REFRESH = f"""
WITH kept AS (SELECT DISTINCT row_id, basket_id, line_no, item_code, sold_at FROM basket_rows
              WHERE item_code IS NOT NULL AND basket_id IS NOT NULL),
times AS (SELECT basket_id AS seq, min(sold_at) AS t FROM kept GROUP BY basket_id),
models AS (SELECT * FROM (VALUES ('old', TIMESTAMP '2026-05-01 00:00:00'), ('new', TIMESTAMP '2026-06-01 00:00:00')) AS m(model, until)),
counts AS (SELECT model, item, neighbor, count(*) AS cnt
           FROM ({pairs_sql(BASKET_POSITIONS, UNTIL_REPEAT)}) JOIN times USING (seq) JOIN models ON t < until GROUP BY ALL),
ranked AS (SELECT model, item, neighbor, cnt / sum(cnt) OVER (PARTITION BY model, item) AS rel_freq,
                  row_number() OVER (PARTITION BY model, item ORDER BY cnt DESC, neighbor) AS rk FROM counts),
best AS (SELECT * FROM ranked WHERE rk <= 5),
cases AS (SELECT item, neighbor FROM ({pairs_sql(BASKET_POSITIONS, NEXT_ONE)}) JOIN times USING (seq)
          WHERE t >= TIMESTAMP '2026-06-01 00:00:00'),
hits AS (SELECT model, count(*) AS n FROM cases JOIN best USING (item, neighbor) GROUP BY model),
chosen AS (SELECT CASE WHEN coalesce((SELECT n FROM hits WHERE model = 'new'), 0)
                         >= coalesce((SELECT n FROM hits WHERE model = 'old'), 0) THEN 'new' ELSE 'old' END AS model)
SELECT model, item, CAST(rk AS INTEGER) AS rank, neighbor, rel_freq FROM best JOIN chosen USING (model)
"""

# -- queries over page views ----------------------------------------------------

CLICK_PAIR_FREQUENCIES = frequencies_sql(CLICK_POSITIONS, UNTIL_REPEAT)
CLICK_WINDOW_FREQUENCIES = frequencies_sql(CLICK_POSITIONS, WINDOW3)
CLICK_HALT_FREQUENCIES = frequencies_sql(CLICK_POSITIONS, HALT_ON_REPEAT)
PAGE_TRANSITION_FREQUENCIES = frequencies_sql(CLICK_POSITIONS, NEXT_ONE)
PRODUCT_VIEW_FREQUENCIES = frequencies_sql(PRODUCT_VIEW_POSITIONS, UNTIL_REPEAT)
NEIGHBORS_UNTIL_REPEAT = listing_sql(CLICK_POSITIONS, UNTIL_REPEAT, "visitor_id")
NEIGHBORS_WINDOW = listing_sql(CLICK_POSITIONS, WINDOW3, "visitor_id")
NEIGHBORS_HALT_ON_REPEAT = listing_sql(CLICK_POSITIONS, HALT_ON_REPEAT, "visitor_id")

VISITS = """
WITH v AS (SELECT DISTINCT view_id, visitor_id, viewed_at, page_type FROM page_views WHERE visitor_id IS NOT NULL),
s AS (SELECT *, coalesce(viewed_at <= lag(viewed_at) OVER w + INTERVAL 30 MINUTES, false) AS goes_on
      FROM v WINDOW w AS (PARTITION BY visitor_id ORDER BY viewed_at, view_id)),
n AS (SELECT *, CAST(sum(CASE WHEN goes_on THEN 0 ELSE 1 END)
                     OVER (PARTITION BY visitor_id ORDER BY viewed_at, view_id) AS BIGINT) AS visit_no FROM s)
SELECT visitor_id, visit_no, min(viewed_at) AS started_at, max(viewed_at) AS ended_at, count(*) AS views,
       first(page_type ORDER BY viewed_at, view_id) AS entry_page, last(page_type ORDER BY viewed_at, view_id) AS exit_page
FROM n GROUP BY visitor_id, visit_no
"""

UNUSUAL_VISITOR_PATHS = f"""
WITH steps AS ({pairs_sql(CLICK_POSITIONS, NEXT_ONE)}), shares AS ({PAGE_TRANSITION_FREQUENCIES})
SELECT seq AS visitor_id, CAST(count(*) AS BIGINT) AS steps, avg(-ln(rel_freq)) AS surprise
FROM steps JOIN shares USING (item, neighbor) GROUP BY seq
"""

CLICK_HISTORY_PROFILE = f"""
SELECT sequences AS histories, positions AS views, longest,
       CAST((SELECT count(*) FROM page_views WHERE visitor_id IS NOT NULL) - positions AS BIGINT)
         AS copies,
       until_repeat, window3, halt_on_repeat
FROM ({_profile_counts(CLICK_POSITIONS)})
"""

# -- queries over text -------------------------------------------------------

WORD_COUNT = word_count_sql("text_lines", "line")
DOCUMENT_WORD_COUNT = word_count_sql("documents", "text")
DOCUMENT_KEYWORDS = f"""
WITH held AS (SELECT doc_name, unnest(regexp_extract_all(line, '{_WORD}')) AS word FROM text_lines),
counts AS (SELECT doc_name, word, count(*) AS cnt FROM held GROUP BY ALL),
docs AS (SELECT word, count(*) AS docs FROM counts GROUP BY word)
SELECT doc_name, word, CAST(cnt AS BIGINT) AS cnt, CAST(docs AS BIGINT) AS docs,
       cnt * ln((SELECT count(DISTINCT doc_name) FROM held) / docs) AS weight
FROM counts JOIN docs USING (word)
"""
WORD_INDEX = f"""
WITH lines AS (SELECT doc_name, line_no, line_id, regexp_extract_all(line, '{_WORD}') AS toks
               FROM text_lines WHERE line IS NOT NULL),
placed AS (SELECT *, coalesce(sum(len(toks)) OVER (PARTITION BY doc_name ORDER BY line_no, line_id
                                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before FROM lines),
held AS (SELECT doc_name, before, unnest(toks) AS word, generate_subscripts(toks, 1) - 1 AS i FROM placed)
SELECT word, doc_name, list(CAST(before + i AS BIGINT) ORDER BY before + i) AS positions FROM held GROUP BY word, doc_name
"""
TEXT_PHRASES = f"""
WITH p AS ({frequencies_sql(TEXT_LINE_POSITIONS, window_rule(1))}),
t AS (SELECT item, neighbor, cnt, CAST(total AS DOUBLE) AS a,
             CAST(sum(cnt) OVER (PARTITION BY neighbor) AS DOUBLE) AS b, CAST(sum(cnt) OVER () AS DOUBLE) AS n FROM p),
cells AS (SELECT *, unnest([{{'o': cnt, 'e': a * b / n}}, {{'o': a - cnt, 'e': a * (n - b) / n}},
                            {{'o': b - cnt, 'e': (n - a) * b / n}}, {{'o': n - a - b + cnt, 'e': (n - a) * (n - b) / n}}]) AS c FROM t)
SELECT item AS word, neighbor AS next_word, cnt, a * b / n AS expected,
       2 * sum(CASE WHEN c.o > 0 THEN c.o * ln(c.o / c.e) ELSE 0 END) AS score
FROM cells GROUP BY item, neighbor, cnt, a, b, n HAVING cnt >= 2 AND cnt > a * b / n AND score >= 10.83
"""
TEXT_PAIR_FREQUENCIES = frequencies_sql(TEXT_LINE_POSITIONS, UNTIL_REPEAT)
TEXT_WINDOW_PAIRS = frequencies_sql(TEXT_LINE_POSITIONS, WINDOW3)
TEXT_HALT_FREQUENCIES = frequencies_sql(TEXT_LINE_POSITIONS, HALT_ON_REPEAT)
NEXT_WORD_FREQUENCIES = frequencies_sql(TEXT_LINE_POSITIONS, NEXT_ONE)
NEXT_WORD_TOP_K = top_k_sql(TEXT_LINE_POSITIONS, NEXT_ONE, 3)
DOCUMENT_WINDOW_PAIRS = frequencies_sql(DOCUMENT_POSITIONS, WINDOW3)

APPROX_TOP_WORDS = f"""
SELECT word, cnt AS cnt_est FROM ({WORD_COUNT}) ORDER BY cnt DESC, word LIMIT 100
"""

LINE_FANOUT_PROFILE = f"""
WITH {_numbered(TEXT_LINE_POSITIONS)},
per AS (SELECT CAST(split_part(seq, ':', 1) AS BIGINT) AS line_id, count(*) AS tokens
        FROM pos GROUP BY 1),
ur AS (SELECT CAST(split_part(a.seq, ':', 1) AS BIGINT) AS line_id, count(*) AS c
       FROM hx a JOIN hx b ON a.seq = b.seq AND b.pos > a.pos AND {UNTIL_REPEAT} GROUP BY 1),
w3 AS (SELECT CAST(split_part(a.seq, ':', 1) AS BIGINT) AS line_id, count(*) AS c
       FROM hx a JOIN hx b ON a.seq = b.seq AND b.pos > a.pos AND {WINDOW3} GROUP BY 1),
hr AS (SELECT CAST(split_part(a.seq, ':', 1) AS BIGINT) AS line_id, count(*) AS c
       FROM hx a JOIN hx b ON a.seq = b.seq AND b.pos > a.pos AND {HALT_ON_REPEAT} GROUP BY 1)
SELECT t.line_id,
       CAST(coalesce(per.tokens, 0) AS BIGINT) AS tokens,
       CAST(coalesce(ur.c, 0) AS BIGINT) AS until_repeat,
       CAST(coalesce(w3.c, 0) AS BIGINT) AS window3,
       CAST(coalesce(hr.c, 0) AS BIGINT) AS halt_on_repeat
FROM (SELECT line_id FROM text_lines WHERE line IS NOT NULL) t
LEFT JOIN per USING (line_id) LEFT JOIN ur USING (line_id)
LEFT JOIN w3 USING (line_id) LEFT JOIN hr USING (line_id)
"""

READ_LINES = f"""
WITH v AS (SELECT line,
                  row_number() OVER (PARTITION BY doc_name ORDER BY line_no, line_id) AS r
           FROM text_lines WHERE line IS NOT NULL),
f AS (SELECT string_split_regex(
               CASE WHEN r = 1 AND starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END
               || chr(10), '{_LINE_BREAK}') AS parts FROM v)
SELECT unnest(parts[1:len(parts) - 1]) AS line FROM f
"""

WRITE_COUNTS = f"""
SELECT word || chr(9) || CAST(cnt AS VARCHAR) AS line FROM ({WORD_COUNT})
"""

# -- queries over orders and events -------------------------------------------

ORDER_PART_PAIR_FREQUENCIES = frequencies_sql(ORDER_POSITIONS, UNTIL_REPEAT)
ORDER_PART_WINDOW_FREQUENCIES = frequencies_sql(ORDER_POSITIONS, WINDOW3)
ORDER_PART_HALT_FREQUENCIES = frequencies_sql(ORDER_POSITIONS, HALT_ON_REPEAT)

EVENT_TYPE_FREQUENCIES_BY_METHOD = f"""
SELECT 'PairCoocur' AS method, * FROM ({frequencies_sql(EVENT_POSITIONS, UNTIL_REPEAT)})
UNION ALL SELECT 'Stripe' AS method, * FROM ({frequencies_sql(EVENT_POSITIONS, WINDOW3)})
UNION ALL SELECT 'Hybrid' AS method, * FROM ({frequencies_sql(EVENT_POSITIONS, HALT_ON_REPEAT)})
"""

# -- stored stripes, flattened to entries --------------------------------------

MERGED_STRIPE_ENTRIES = """
SELECT item, e.neighbor AS neighbor, CAST(sum(e.cnt) AS BIGINT) AS cnt
FROM (SELECT item, unnest(entries) AS e FROM stripe_parts WHERE item IS NOT NULL)
WHERE e.neighbor IS NOT NULL AND e.cnt IS NOT NULL
GROUP BY item, e.neighbor
"""

SIMILAR_ITEMS = f"""
WITH v AS ({MERGED_STRIPE_ENTRIES}),
squares AS (SELECT item, CAST(sum(cnt * cnt) AS DOUBLE) AS sq FROM v GROUP BY item),
dots AS (SELECT a.item, b.item AS other, CAST(sum(a.cnt * b.cnt) AS DOUBLE) AS dot
         FROM v a JOIN v b ON a.neighbor = b.neighbor AND a.item <> b.item GROUP BY ALL),
found AS (SELECT d.item, other, least(dot / sqrt(s.sq * o.sq), 1.0) AS similarity
          FROM dots d JOIN squares s ON d.item = s.item JOIN squares o ON d.other = o.item WHERE dot > 0)
SELECT item, CAST(rk AS INTEGER) AS rank, other, similarity
FROM (SELECT *, row_number() OVER (PARTITION BY item ORDER BY round(similarity, 9) DESC, other) AS rk FROM found)
WHERE rk <= 5
"""
