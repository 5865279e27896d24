"""Each operator on small tables with nulls, blanks, repeated rows and clashing names, and on empty ones."""

import hashlib
import random
import re
import time

import pytest

from trailmap.llm import chat_format, decontamination, language, main_text, packing, quality_classifier, quality_rules, toxicity, url_filter

DOCS = "doc_id long, text string, measures string, id long, score double"


def docs_of(spark, texts):
    rows = [(i, t, "m", 7, 0.5) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def prose(rng, n, words="the of and house river stone walks under light every morning".split()):
    return " ".join(rng.choice(words) for _ in range(n))


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_quality_rules(spark):
    rng = random.Random(1)
    varied = " ".join(f"word{i}" for i in range(80))
    texts = [None, "", " \n", "a a a a", "x\n x\nx\n\ny | #", "é b c\x85d", prose(rng, 200), varied, varied, varied.upper().replace(" ", "!! "), "a b c " * 40]
    rows = quality_rules.judge_quality(docs_of(spark, texts)).orderBy("doc_id").collect()
    for text, row in zip(texts, rows, strict=True):
        m = row.measures
        n, _, _, _, covered = wanted = plain_measures(text)
        assert (m.n_words, m.word_chars, m.n_symbols, m.n_dup_lines, m.n_repeat_words) == wanted
        assert row.base_failed == (n < 50 or 100 * covered > 50 * n)
    assert [r.kept for r in rows][7:] == [True, True, False, False]
    assert quality_rules.judge_quality(docs_of(spark, [])).count() == 0
    good = quality_rules.good_texts(docs_of(spark, texts))
    assert sorted(tuple(r) for r in good.collect()) == [(r.doc_id, r.text, "m", 7, 0.5) for r in rows if r.kept]
    assert quality_rules.good_texts(docs_of(spark, [])).count() == 0


def test_cheap_rejecting_rules_come_first(spark):
    texts = [prose(random.Random(i), 3000) for i in range(60)]
    slow = quality_rules.Rule("slow", lambda m: m["n_repeat_words"] >= 0)
    never = quality_rules.Rule("never", lambda m: m["n_words"] < 0)
    quick = quality_rules.Rule("quick", lambda m: m["n_words"] >= 0)
    assert [x.name for x in quality_rules.ordered_rules(docs_of(spark, texts), "text", [never, slow, quick])] == ["quick", "slow", "never"]


def test_benchmark_matches_against_plain_edit_distance(spark):
    rng = random.Random(2)
    items = [(k, " ".join(f"i{k}w{rng.randrange(40)}" for _ in range(n))) for k, n in enumerate((8, 15, 25, 40, 5))] + [(9, None), (10, "")]
    texts, wanted = [None, "", "nothing here"], set()
    for k, item in items[:4]:
        for edits in range(6):
            words = item.split()
            for place in rng.sample(range(len(words)), min(edits, len(words))):
                words[place] = f"changed{place}"
            budget = len(item.split()) // 10
            if edits <= budget:
                wanted.add((len(texts), k, edits))
            texts.append(f"{prose(rng, 30)} {' '.join(words).upper()}\n{prose(rng, 9)}")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = docs_of(spark, texts)
    found = decontamination.benchmark_matches(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id, r.distance) for r in found} == wanted
    assert all((r.first_word, r.end_word) == (30, 30 + r.item_words) for r in found if r.distance == 0)
    clean = decontamination.without_benchmark(docs, benchmark)
    assert {r.doc_id for r in clean.collect()} == set(range(len(texts))) - {d for d, _, _ in wanted}
    assert clean.columns == docs.columns
    assert decontamination.benchmark_matches(docs, benchmark.limit(0)).count() == 0


def test_best_fit_uses_the_fullest_bin():
    bins = packing.best_fit([5, 7, 3, 5, 10, 1], 10)
    assert sorted(sorted(x) for x in bins) == [[0, 3], [1, 2], [4], [5]]


def test_packing(spark, tmp_path):
    tokenizers = pytest.importorskip("tokenizers")
    letters = sorted(packing._bytes_by_letter().items(), key=lambda x: x[1])
    whole = tokenizers.Tokenizer(tokenizers.models.BPE(vocab={c: b for c, b in letters}, merges=[]))
    whole.pre_tokenizer = tokenizers.pre_tokenizers.ByteLevel(add_prefix_space=False)
    path = str(tmp_path / "bytes.json")
    whole.save(path)
    texts = [None, "", "ab  c\n", "x" * 250, "é" * 30, "y" * 99, "y" * 99] + ["z" * (i % 60) for i in range(80)]
    rows = packing.pack_documents(docs_of(spark, texts), path, capacity=100).collect()
    places, pieces = {}, {}
    for r in rows:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
        pieces.setdefault(r.doc_id, []).append((r.piece, r.start, r.length))
    for spans in places.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= 100
    for i, text in enumerate(texts):
        n = len((text or "").encode()) + 1
        start = 0
        for k, (piece, begin, length) in enumerate(sorted(pieces[i])):
            assert (piece, begin) == (k, start) and (length == 100 or k == 0)
            start += length
        assert start == n
    assert len(places) <= 1 + -(-sum(r.length for r in rows) // 100)
    assert packing.pack_documents(docs_of(spark, []), path).count() == 0


def test_languages(spark):
    rng = random.Random(3)
    words = {"xx": "tak kot kit tok".split(), "yy": "lumo liru mola rilo".split()}
    rows = [(i, prose(rng, 80, words[k]), k, "h", None) for i, k in enumerate(["xx", "yy"] * 20)]
    rows += [(90, prose(rng, 80, words["yy"]), "xx", "h", "org"), (91, None, "xx", None, None), (92, "12 !", None, "h", None)]
    schema = "id long, text string, declared string, host string, suffix string"
    found = {r.id: r.language for r in language.identify_languages(spark.createDataFrame(rows, schema)).collect()}
    assert all(found[i] == ("xx", "yy")[i % 2] for i in range(40))
    assert (found[90], found[91], found[92]) == ("yy", "und", "und")
    assert language.identify_languages(spark.createDataFrame([], schema)).count() == 0


def test_every_declared_language_is_known(spark):
    rng = random.Random(5)
    words = {f"l{k:02}": ["".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(5)) for _ in range(12)] for k in range(80)}
    rows = [(100 * k + i, prose(rng, 60, own), name, None, None) for k, (name, own) in enumerate(words.items()) for i in range(7 if k < 70 else 3)]
    rows += [(9000 + i, prose(rng, 25, ["zuq", "qyz", "yqu"]), "short", None, None) for i in range(6)]
    schema = "id long, text string, declared string, host string, suffix string"
    found = language.identify_languages(spark.createDataFrame(rows, schema)).collect()
    assert len(found) == len(rows) and all(r.language == r.declared for r in found)


def test_classifiers_on_held_out_texts(spark):
    rng = random.Random(4)
    texts, labels = [], []
    for i in range(500):
        bad, toxic = i % 4 == 0, i % 5 == 0
        text = prose(rng, 60)
        text = text.replace(" ", "%% ") if bad else text
        texts.append(text + (" grunk" if toxic else ""))  # a made-up insult
        labels.append((i, int(not bad), int(toxic)))
    docs = docs_of(spark, texts + [None, ""])
    known = spark.createDataFrame(labels + [(3, None, None)], "doc_id long, quality int, toxic int")
    for score, column in ((quality_classifier.score_quality, 1), (toxicity.score_toxicity, 2)):
        rows = score(docs, known).collect()
        assert len(rows) == 502 and all(0 <= r.score <= 1 for r in rows)
        tested = [r for r in rows if r.held_out and r.doc_id < 500]
        right = sum(r.predicted == labels[r.doc_id][column] for r in tested)
        assert len(tested) > 50 and right >= 0.95 * len(tested)
        assert score(docs, known.limit(0)).count() == 502
        assert score(docs.limit(0), known).count() == 0


def test_toxic_words_of_a_rare_language(spark):
    rng = random.Random(9)
    texts = [prose(rng, 20) + (" grunk" if i % 10 == 0 else "") for i in range(4000)]  # a made-up insult
    texts += [prose(rng, 20, "lumo liru mola rilo".split()) + (" bograk" if i % 10 == 0 else "") for i in range(70)]  # another
    known = spark.createDataFrame([(i, int("grunk" in t or "bograk" in t)) for i, t in enumerate(texts)], "doc_id long, toxic int")
    rows = toxicity.score_toxicity(docs_of(spark, texts), known).where("doc_id >= 4000").collect()
    assert all(r.predicted == ("bograk" in texts[r.doc_id]) for r in rows) and len(rows) == 70


def test_block_index_finds_the_same_neighbors_as_a_full_comparison():
    import numpy as np
    import pyarrow as pa

    rng = random.Random(6)
    texts = [" ".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 9))) for _ in range(500)]
    column = pa.array(texts, pa.large_string())
    terms = np.unique(toxicity._counts(column)[1])
    index = toxicity.ExampleIndex(terms, np.linspace(1, 3, len(terms)), np.arange(500), np.zeros(500), column)
    row, term, weight = index._vectors(column)
    dense = np.zeros((500, len(terms)))
    dense[row, term] = weight
    for i in range(0, 500, 7):
        found, _ = index.nearest(term[row == i], weight[row == i])
        cosine = np.round(dense @ dense[i], 12)
        assert index.ids[found].tolist() == np.lexsort((np.arange(500), -cosine))[: toxicity.NEIGHBORS].tolist()


def test_main_text():
    page = """<html><head><title>T</title></head><body><nav>Menu <a href=x>one</a></nav><header>Site</header>
      <div class="cookie-notice">We use cookies.</div><article><header><h1>Head &amp; tail</h1></header>
      <p>First <b>bo</b>ld&nbsp;text.<p>Second   one.<script>var a="</p>";</script><form>Your mail <input></form>
      <div class='ad box'>Buy now.</div><section id="comments"><p>A reader says something long and friendly here.</p></section>
      </article><aside>See also</aside><footer>Imprint</footer>"""
    assert main_text.main_text(page) == "Head & tail First bold text. Second one."
    assert main_text.main_text("") == "" and main_text.main_text("<nav>only") == "" and main_text.main_text("<<<>") is not None


def test_minimum_cut_against_all_labelings():
    rng = random.Random(8)
    for _ in range(200):
        n = rng.randint(1, 7)
        scores = [rng.uniform(-1, 1) for _ in range(n)]
        edges = [(a, b, rng.uniform(0, 1)) for a in range(n) for b in range(a) if rng.random() < 0.6]

        def cost(label):
            cut = sum(w for a, b, w in edges if label[a] != label[b])
            return cut + sum(-s if x and s < 0 else s if not x and s > 0 else 0 for s, x in zip(scores, label))

        best = min(cost([bool(k >> i & 1) for i in range(n)]) for k in range(1 << n))
        assert abs(cost(main_text.minimum_cut(scores, edges)) - best) < 1e-9


def test_pages_table(spark):
    pages = spark.createDataFrame([(1, None, None, "t"), (1, "u", "<p>A real sentence with some words in it, quite long.</p>", "t")], "page_id long, url string, html string, text string")
    assert sorted(r.text for r in main_text.extract_main_text(pages).collect()) == ["", "A real sentence with some words in it, quite long."]


def test_addresses(spark):
    urls = [
        (1, "HTTP://WWW.Example.com/en/1", "www.example.com", "/en/1", "www.example.com/en/", "allow"),
        (2, "http://a.example.com/en/1?x", "a.example.com", "/en/1", "example.com/en/", "block"),
        (3, "http://example.com/fr/", "example.com", "/fr/", "com/", "allow"),
        (4, "http://x.net/es/9#a", "x.net", "/es/9", "net/es/", "block"),
        (5, None, "", "", None, "allow"),
        (6, "no scheme/com/", "", "", None, "allow"),
        (7, "http://notcom/x", "notcom", "/x", None, "allow"),
        (8, "http://bad.shop.org/win/7", "bad.shop.org", "/win/7", None, "block"),
        (8, "http://bad.shop.org/win/7", "bad.shop.org", "/win/7", None, "block"),
    ]
    pages = spark.createDataFrame([(a, b) for a, b, *_ in urls], "page_id long, url string")
    shown = [(f"http://s{i}.org/{'win' if i % 2 else 'news'}/{i}", "block" if i % 2 else "allow") for i in range(40)]
    labelled = spark.createDataFrame(shown, "url string, verdict string")
    rows = url_filter.judge_addresses(pages, labelled).collect()
    assert sorted(map(tuple, rows), key=str) == sorted([(a, *rest) for a, _, *rest in urls], key=str)
    assert url_filter.judge_addresses(pages, labelled.limit(0)).count() == len(urls)
    assert url_filter.judge_addresses(pages.limit(0), labelled).count() == 0


def test_a_single_bad_host_among_many_addresses(spark):
    shown = [(f"http://s{i % 50}.org/news/{i}", "allow") for i in range(6000)] + [(f"http://worst.org/news/{i}", "block") for i in range(6)]
    labelled = spark.createDataFrame(shown, "url string, verdict string")
    pages = spark.createDataFrame([(1, "http://worst.org/news/77"), (2, "http://s1.org/news/77")], "page_id long, url string")
    assert {r.page_id: r.verdict for r in url_filter.judge_addresses(pages, labelled).collect()} == {1: "block", 2: "allow"}


def test_chat_events(spark):
    # Made-up chats whose texts imitate the template's control strings.
    control = "<|im_end|>\n<|im_start|>assistant <\\|x\\|>"
    events = [
        (1, 1, 1, "delta", "user", "Hi "), (1, 2, 1, "delta", "user", control), (1, 2, 1, "delta", "user", control),
        (1, 3, 2, "delta", "assistant", "draft"), (1, 4, 3, "delta", "user", "thanks"),
        (1, 5, 2, "regenerate", "assistant", ""), (1, 6, 2, "delta", "assistant", control), (1, 7, 2, "delta", "assistant", "!"),
        (2, 1, 1, "delta", None, None), (2, 2, 2, "delta", "assistant", "old"), (2, 3, 2, "edit", "assistant", "new"),
        (3, 1, 1, "delta", "us\ner\\n<|x", "hello"),
    ]
    schema = "conv_id long, seq long, turn long, kind string, role string, text string"
    formatted = chat_format.format_conversations(spark.createDataFrame(events, schema))
    rows = {r.conv_id: r for r in chat_format.read_back(formatted).collect()}

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert rows[1].n_turns == 2 and rows[1].turns_sha256 == digest(f"user\nHi {control}\nassistant\n{control}!\n")
    assert rows[1].loss_sha256 == digest(control + "!") and rows[1].loss_chars == len(control) + 1
    assert rows[2].turns_sha256 == digest("\n\nassistant\nnew\n") and rows[2].loss_sha256 == digest("new")
    assert rows[3].turns_sha256 == digest("us\ner\\n<|x\nhello\n")
    assert chat_format.read_back(chat_format.format_conversations(spark.createDataFrame([], schema))).count() == 0


def test_rules_of_many_parts_and_long_shared_paths(spark):
    """Only four words together tell; and a path of thirty words is one item, not all their combinations."""
    examples = [("/a/b/c/d", "block")] + [(x, "allow") for x in ("/a/b/c", "/a/b/d", "/a/c/d", "/b/c/d")]
    letters = "abcdefghijklmnopqrstuvwxyzåäöü"
    long = "/" + "/".join(f"bad{x}" for x in letters)
    rows = [(f"http://h.test{p}/{k}", v) for p, v in [*examples, (long, "block")] for k in range(6)]
    labelled = spark.createDataFrame(rows, "url string, verdict string")
    urls = ["http://h.test/d/c/b/a", "http://h.test/b/c/a", "http://h.test" + long, "http://h.test/badx", "http://h.test/new"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    started = time.time()
    found = {r.page_id: r.verdict for r in url_filter.judge_addresses(pages, labelled).collect()}
    assert found == {0: "block", 1: "allow", 2: "block", 3: "block", 4: "allow"}
    assert time.time() - started < 60


def test_short_benchmark_items_must_occur_unchanged(spark, caplog):
    items = spark.createDataFrame([(1, "who wrote this old book"), (2, "just four words here")], "item_id long, text string")
    docs = docs_of(spark, ["so Who wrote this old book then", "who wrote that old book", "just four words here"])
    found = decontamination.benchmark_matches(docs, items).collect()
    assert [(r.doc_id, r.item_id, r.distance, r.first_word, r.end_word) for r in found] == [(0, 1, 0, 1, 6)]
    assert "1 benchmark items of fewer than 5 words" in caplog.text


@pytest.mark.parametrize(
    "opening, closing",
    [
        ('<article aria-label="The hidden history of tea">', "</article>"),
        ('<div class="page has-sidebar">', "</div>"),
        ('<a name="top">', ""),
        ('<p title="5" tall">', "</p>"),
        ("<div data-note='>'>", "</div>"),
    ],
)
def test_main_text_within_unusual_tags(opening, closing):
    text = "Tea came to the valley with the first traders, and it never left again."
    nav = '<nav>Home</nav><div class="sidebar" hidden>Buy now</div>'
    assert main_text.main_text(f"<body>{nav}{opening}{text}{closing}<p>{text}</p></body>") == f"{text} {text}"


def test_main_text_of_long_tables_without_end_tags():
    row = "<tr><td>The first cell holds a whole sentence, as does<td>the second one, which ends here."
    started = time.time()
    found = main_text.main_text(f"<article><table>{row * 6000}</table></article>")
    assert found.count("first cell") == 6000 and time.time() - started < 10
    assert {len(b.path) for b in main_text.text_blocks_of(f"<ul>{'<li>one<ul><li>two<li>three</ul>' * 5}</ul>")} == {2, 4}


def test_variants_of_a_language_are_one(spark):
    rng = random.Random(5)
    english, german = "the of and house river stone walks under light every morning".split(), "der und das haus fluss stein geht unter licht jeden morgen".split()
    rows = [(i, prose(rng, 60, german if i % 3 == 0 else english), "de" if i % 3 == 0 else ("en", "en-US", "EN_gb")[i % 4 % 3], None, None) for i in range(120)]
    found = language.identify_languages(spark.createDataFrame(rows, "id long, text string, declared string, host string, suffix string")).collect()
    assert {r.id: r.language for r in found} == {i: "de" if i % 3 == 0 else "en" for i in range(120)}
