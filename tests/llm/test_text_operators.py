"""Text operators against brute force, on small made-up rows that include odd ones."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shiftwise.llm import bpe, mixing, neighbours, page_text, personal_data, quality, sharding, text_links, token_counts, url_rules

SCHEMA = "doc_id long, text string, source string, host string, size long"
VOCABULARY = f"{os.environ.get('TOKENIZER_DIR', '')}/byte_bpe_50k.json"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdeé", k=draw.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> list[tuple[int, str | None, str | None]]:
    """Made-up texts: null, empty, blank, short, very long, equal, nearly equal and repetitive ones."""
    base = words(1, 300)
    near = [*base[:150], "changed", *base[151:]]
    rows = [None, "", " \n\t", "one", "Two words", " ".join(base), " ".join(base).upper(), " ".join(near),
            " ".join(words(2, 9)) + "\n" + " ".join(words(2, 9)) + "\n" + " ".join(words(2, 9)),
            " ".join(words(3, 30_000)), "a  b <|endoftext|> \x1c c\x85 d\r\n\n e", "# $ % & | < > word"]
    rows += [" ".join(words(n, 40)) for n in range(10, 40)]
    return [(i, t, None if i % 7 == 0 else f"s{i % 3}") for i, t in enumerate(rows)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, s, "clash", 5) for i, t, s in texts], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_quality_measures_match_a_plain_count(docs, texts, no_docs):
    got = {r.doc_id: r for r in quality.judged(docs).collect()}
    for i, text, _ in texts:
        text = text or ""
        found, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = Counter(tuple(found[k:k + 8]) for k in range(len(found) - 7))
        covered = {k + j for k in range(len(found) - 7) if windows[tuple(found[k:k + 8])] > 1 for j in range(8)}
        assert (got[i].n_words, got[i].word_chars, got[i].n_symbols, got[i].n_dup_lines, got[i].n_repeat_words) == (
            len(found), sum(map(len, found)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))
        assert got[i].base_failed == (len(found) < 20 or 100 * len(covered) > 30 * len(found))
    assert quality.judged(no_docs).count() == 0
    assert {r.doc_id for r in quality.good_documents(docs).collect()} == {i for i, r in got.items() if r.kept}


def test_a_host_that_mostly_fails_is_rejected(spark):
    # Made-up hosts: one nearly all symbols, one clean.
    rows = [(i, " ".join(words(i, 30)) + (" #" * 30 if i < 50 else ""), "bad" if i < 51 else "good", "", 0) for i in range(150)]
    got = {r.doc_id: r.kept for r in quality.judged(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {i: i >= 51 for i in range(150)}


def test_shards_are_even_and_hold_the_same_mixture(docs, texts, no_docs):
    rows = sharding.interleaved_shards(docs, 4).collect()
    sizes = Counter(r.shard for r in rows)
    assert len(rows) == len(texts) and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r.slot for r in rows if r.shard == s) == list(range(n)) for s, n in sizes.items())
    source = {i: s for i, _, s in texts}
    for s in set(source.values()):
        parts = [sum(source[r.doc_id] == s for r in rows if r.shard == k) for k in range(4)]
        assert max(parts) - min(parts) <= 2
    assert sharding.interleaved_shards(no_docs, 4).count() == 0


def test_the_mix_meets_its_budgets(docs, no_docs):
    # Without the text that is longer than its source's budget.
    rows = mixing.mixed(docs.where("doc_id != 9"), [1.0, 2.0, 3.0]).collect()
    sources = {(r.source_size, r.target) for r in rows}
    for size, target in sources:
        own = [r for r in rows if (r.source_size, r.target) == (size, target)]
        assert abs(sum(r.size * r.copies for r in own) - target) <= 40 and all(r.copies <= 3 for r in own)
    assert math.isclose(sum(target for _, target in sources), sum(r.size for r in rows))
    assert mixing.mixed(no_docs, [1.0]).count() == 0


def test_few_long_texts_meet_a_budget_that_they_can_meet():
    one = np.ones(3, np.int64)
    assert mixing.fitted_counts(np.array([30_000, 26_000, 24_000]), one, 50_000).tolist() == [0, 1, 1]
    lengths = np.array([90_000, 70_001, 50_020, 30_300, 11_000])
    assert mixing.fitted_counts(lengths, np.array([2, 1, 3, 1, 1]), 200_341).tolist() == [0, 1, 2, 1, 0]


def test_tokens_match_the_tokenizer_library(docs, texts, no_docs):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(VOCABULARY)
    counts = {r.doc_id: r for r in token_counts.token_counts(docs, VOCABULARY).collect()}
    decoded = {r.doc_id: r for r in bpe.decoded(bpe.encoded(docs, VOCABULARY), VOCABULARY).collect()}
    for i, text, _ in texts:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert decoded[i].ids == ids and decoded[i].text == (text or "") and counts[i].n_tokens == len(ids)
    assert bpe.encoded(no_docs, VOCABULARY).count() == token_counts.token_counts(no_docs, VOCABULARY).count() == 0


def test_similar_texts_match_all_pairs(docs, texts, no_docs):
    def shingles(text):
        found = WORD.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
        return {tuple(found[k:k + 5]) for k in range(max(1, len(found) - 4))} if found else set()

    sets, smallest = {i: shingles(t) for i, t, _ in texts}, {i: i for i, _, _ in texts}
    for _ in range(3):
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    smallest[a] = min(smallest[a], smallest[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in text_links.similar_texts(docs).collect()}
    assert got == {i: (len(sets[i]), smallest[i]) for i in sets} and smallest[7] == 5
    assert text_links.similar_texts(no_docs).count() == 0


def test_contexts_reveal_identifiers_of_other_forms(spark, no_docs):
    # Made-up addresses, numbers and names.
    rows = [(i, f"Please {w} write to ann.{i}@mail.example.com today", "", "", 0) for i, w in enumerate(words(4, 30))]
    rows += [(90, "Please do write to X-558812-77 today", "", "", 0), (91, "Version 2.0 of 123456 things", "", "", 0),
             (92, None, "", "", 0), (93, "1.2.3.400 10.0.0.1 or 4111 1111 1111 1111 +1 (555) 555-0100", "", "", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = {r.doc_id: [(s.kind, s.start, s.end, s.seed) for s in r.spans] for r in personal_data.personal_data(docs).collect()}
    assert got[90] == [("email", 19, 30, False)] and got[91] == got[92] == []
    assert [s[0] for s in got[93]] == ["ip", "card", "phone"]
    masked = docs.where("doc_id = 93").join(personal_data.personal_data(docs), "doc_id").select(
        personal_data.masked(docs["text"], personal_data.F.col("spans"))).first()[0]
    assert masked == "1.2.3.400 [ip] or [card] [phone]"
    assert personal_data.personal_data(no_docs).count() == 0


def test_contexts_reveal_numbers_in_groups_and_at_the_start(spark):
    # Made-up numbers.
    rows = [(i, f"Phone: +1 212 555 01{i} or call me at +1 (212) 555-02{i}", "", "", 0) for i in range(10, 90)]
    others = {90: ("Just call me at (212) 555-0147 today", "(212) 555-0147"), 91: ("Do call me at 020 7946 0958.", "020 7946 0958"),
              92: ("Phone: 5550147", "5550147"), 93: ("In 2020 a1 b2 call me at 5550148-AB", "5550148-AB"),
              94: ("Call me at 5550149 10.0.0.1", "5550149")}
    docs = spark.createDataFrame(rows + [(i, t, "", "", 0) for i, (t, _) in others.items()], SCHEMA)
    for r in personal_data.personal_data(docs).where("doc_id >= 90").collect():
        text, number = others[r.doc_id]
        assert [text[s.start:s.end] for s in r.spans if not s.seed] == [number]
        assert {s.kind for s in r.spans if not s.seed} == {"phone"}


def test_longest_url_rule_wins(spark):
    rules = spark.createDataFrame([("net/", "block"), ("a.net/x/", "allow"), ("b.a.net/", "block")], "rule string, verdict string")
    urls = {1: "http://c.A.net/x/1?q", 2: "https://b.a.net/x/", 3: "https://b.a.net/", 4: "http://xnet/", 5: None, 6: "net/", 7: "x://net"}
    pages = spark.createDataFrame([*urls.items(), (1, urls[1])], "page_id long, url string")
    rows = url_rules.url_verdicts(pages, rules).collect()
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in rows}
    assert len(rows) == 8 and got[1] == ("c.a.net", "/x/1", "a.net/x/", "allow")
    assert [got[i][2] for i in (2, 3, 4, 5, 6, 7)] == ["b.a.net/", "b.a.net/", None, None, None, None]


def test_main_text_leaves_out_other_page_parts(spark):
    # Made-up pages.
    pages = {1: "<body><nav><a href=/>Home</a></nav><ARTICLE><h1>A &amp; b</h1><p>One\n two<p>Th<b>re</b>e<div class='comments'>"
                "<p>Nice text, thank you!</p></div></ARTICLE><footer>Bye</footer>", 2: None, 3: "", 4: "<script>x</script>"}
    rows = page_text.main_texts(spark.createDataFrame([(i, "u", h) for i, h in pages.items()], "page_id long, url string, html string"))
    assert {r.page_id: r.text for r in rows.collect()} == {1: "A & b One two Three", 2: "", 3: "", 4: ""}


def test_scripts_with_signs_of_tags_hide_nothing_else():
    # A made-up page.
    page = "<script>for(i=0;i<n;i++)f(i)</script><article>One</article><SCRIPT>a<b;'<!--'</SCRIPT ><p>Two</p><style>x<y"
    assert [b.text for b in page_text.blocks_of(page)] == ["One", "Two"]


def test_articles_count_inside_page_wide_wrappers(spark):
    # Made-up pages.
    story = "The bridge was closed for two days while workers looked for cracks in its pillars and found none."
    rest = "<aside><p>Read more about the old bridge and about all the others in town.</p></aside>"
    remarks = f"<section class=comments><article><p>{story * 3}</p></article></section>"
    pages = [f"<body><form action=/><nav>Home</nav><article><p>{story}</p></article>{rest}</form></body>",
             f"<body><div class='content has-sidebar'><p>{story}</p>{rest}</div></body>",
             f"<body><div class='sidebar-left'><main><p>{story}</p></main>{rest}</div></body>",
             f"<body><article><p>{story}</p></article>{rest}{remarks}</body>"]
    rows = page_text.main_texts(spark.createDataFrame([(i, "u", h) for i, h in enumerate(pages)], "page_id long, url string, html string"))
    assert {r.page_id: r.text for r in rows.collect()} == dict.fromkeys(range(4), story)


def test_neighbours_match_brute_force(spark):
    draw = random.Random(5)
    rows = {i: [draw.gauss(0, 1) for _ in range(20)] for i in range(1200)}
    rows |= {i: rows[3] for i in range(1200, 1230)}
    odd = {2000: None, 2001: [0.0] * 20, 2002: [math.nan] * 20, 2003: [None] * 20, 2004: [1.0], 2005: [1.0] * 21}
    table = spark.createDataFrame([*rows.items(), *odd.items()], "vec_id long, embedding array<double>")
    got: dict[int, list[int]] = {}
    for r in neighbours.nearest_neighbours(table, table.where("vec_id % 100 = 3 or vec_id > 1999")).orderBy("query_id", "rank").collect():
        assert math.isclose(r.score, math.dist(rows[r.query_id], rows[r.vec_id]))
        got.setdefault(r.query_id, []).append(r.vec_id)
    true = {q: sorted((math.dist(rows[q], v), i) for i, v in rows.items() if i != q)[:10] for q in rows if q % 100 == 3}
    assert got.keys() == true.keys() and got[3] == list(range(1200, 1210))
    assert sum(i in got[q] for q in true for _, i in true[q]) >= 0.9 * 10 * len(true)
    few = table.where("vec_id < 5")
    assert neighbours.nearest_neighbours(few, few).count() == 20


def test_rules_without_urls_judge_nothing(spark):
    rules = spark.createDataFrame([("net/", "block")], "rule string, verdict string")
    assert url_rules.url_verdicts(spark.createDataFrame([], "page_id long, url string"), rules).count() == 0


def test_a_very_long_text_among_short_ones_takes_little_memory():
    import tracemalloc

    lengths = np.array([*range(1, 300), 2_000_000])
    counts = np.array([5] * 299 + [1])
    tracemalloc.start()
    taken = mixing.fitted_counts(lengths, counts, 2_100_003)
    assert int((lengths * taken).sum()) == 2_100_003 and (taken <= counts).all()
    assert tracemalloc.get_traced_memory()[1] < 200_000_000


def test_the_knapsack_matches_all_choices():
    draw = random.Random(9)
    for _ in range(200):
        lengths = np.array(sorted(draw.sample(range(1, 40), 4)))
        counts = np.array([draw.randint(1, 3) for _ in lengths])
        sums = {0}
        for length, count in zip(lengths.tolist(), counts.tolist(), strict=True):
            sums = {s + length * n for s in sums for n in range(count + 1)}
        budget = draw.randint(0, int((lengths * counts).sum()))
        taken = mixing.fitted_counts(lengths, counts, budget)
        assert (taken <= counts).all() and int((lengths * taken).sum()) == max(s for s in sums if s <= budget)


def test_long_random_strings_are_secrets(spark):
    # Made-up credentials; the last one is too short to be told by its form and is found by its context.
    keys = [f"a{i:02}b7d{i:03}aa4a5fcc783" for i in range(20)]
    texts = [f'Set my token = "{k}" now' for k in keys] + ['Set my token = "ab12345" now', "Counterrevolutionaries2 met in 1234567890123456789"]
    docs = spark.createDataFrame([(i, t, "", "", 0) for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: [(s.kind, texts[r.doc_id][s.start:s.end], s.seed) for s in r.spans] for r in personal_data.personal_data(docs).collect()}
    assert all(got[i] == [("secret", k, False)] for i, k in enumerate(keys))
    assert got[20] == [("secret", "ab12345", False)] and got[21] == []


def test_fixed_kinds_match_a_plain_search(spark):
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+",
                "card": r"[0-9](?:[ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]"}

    def valid(kind: str, value: str) -> bool:
        digits = [int(c) for c in value if c.isdigit()]
        double = [d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
        return {"email": True, "ip": all(int(p) <= 255 for p in value.split(".")) if kind == "ip" else False,
                "card": 14 <= len(digits) <= 19 and sum(double) % 10 == 0, "phone": 10 <= len(digits) <= 15}[kind]

    draw = random.Random(11)
    bits = ["a.b@c.de", "10.0.0.1", "300.1.1.1", "4111 1111 1111 1111", "+1 (555) 555-0100", "1.2", "@", "x", " ", "\n", "é", "-", "7", "12345678"]
    texts = ["".join(draw.choices(bits, k=draw.randint(1, 12))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, "", "", 0) for i, t in enumerate(texts)], SCHEMA)
    for r in personal_data.personal_data(docs).collect():
        found = sorted((m.start(), n, m.end(), k) for n, (k, p) in enumerate(patterns.items())
                       for m in re.finditer(p, texts[r.doc_id]) if valid(k, m[0]))
        assert [(s.start, s.end, s.kind) for s in r.spans if s.seed] == [(a, b, k) for a, _, b, k in found]


def test_notices_in_plain_elements_are_left_out(spark):
    # Made-up pages that the classifier has not seen: their notices and legal lines carry no mark, or only a class.
    story = ("<p>The orchestra opened its season with a long and quiet piece.</p><p>Few people coughed.</p>"
             "<p>After the break the conductor asked the visitors to stand up and sing along with the choir.</p>")
    text = ("The orchestra opened its season with a long and quiet piece. Few people coughed. "
            "After the break the conductor asked the visitors to stand up and sing along with the choir.")
    links = "".join(f"<li><a href='/{i}'>Page {i}</a></li>" for i in range(4))
    around = [("<div class='disclaimer alert'>Back at noon</div>", ""), ("<div>Our website is unavailable tonight due to maintenance.</div>", ""),
              ("", "<div>Copyright 2023 Hill Gazette and its writers</div>"), ("<p>Please accept cookies.</p>", "<p>© Hill Gazette</p>"),
              ("", "<div>Read our privacy policy and the terms of use.</div>"), ("<p>Register to get our newsletter by mail.</p>", "")]
    pages = [f"<body><ul>{links}</ul>{before}<div>{story}</div>{after}<ul>{links}</ul></body>" for before, after in around]
    rows = page_text.main_texts(spark.createDataFrame(list(enumerate(pages)), "page_id long, html string").withColumn("url", F.lit("u")))
    assert {r.page_id: r.text for r in rows.collect()} == dict.fromkeys(range(len(pages)), text)
