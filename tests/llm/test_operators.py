"""Corpus operators against brute-force versions, the libraries they follow and odd rows.

All texts, pages, numbers and addresses here are made up for the tests.
"""

import hashlib
import html
import os
import random
import re
import zlib

import duckdb
import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from orchard.llm import (decontamination, fingerprints, html_text, personal_data, pieces, quality, site_lines,
                         token_files, toxicity, vector_search)

DOCS = "doc_id long, text string, source string, extra string"
ODD = [(1, None, "a", "x"), (2, "", "a", "x"), (3, "   ", None, "x"), (4, "word " * 30_000, "a", None),
       (5, "Same text.", "b", "x"), (6, "Same text.", "b", "x"), (6, "Same text.", "b", "x"), (7, "é", "", "\n")]
SCRAPS = ["a", "b", " ", "  ", "\n", "▁", "é", "é", "日本", "🙂", "the", "ing", ".", "<0x0A>", "\t", "\xa0", "12", "<s>",
          "\x00", "'s", "İ", "ΑΣ", "²! ", "<|endoftext|> ", "b*** "]


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(ODD, DOCS)


def table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def scraps(n, seed=5):
    pick = random.Random(seed)
    return ["".join(pick.choice(SCRAPS) for _ in range(pick.randint(0, 9))) for _ in range(n)]


def test_pieces_equal_the_library(spark, odd):
    model = pieces.read_model()
    own = pieces.PieceCodec(model)
    for text in [*scraps(3000), "long" * 100 + " word"]:
        ids = own.library.encode(text)
        assert next(own.encode([text])) == ",".join(map(str, ids))
        assert own.decode(",".join(map(str, ids))) == own.library.decode(ids)
        for word in filter(None, pieces.split_words(text)):  # the agendas themselves, without the library's check
            expected = ",".join(map(str, own.library.encode(word)))
            assert own.encode_word(word) == own.merge_all([word])[0] == expected
    got = {r.doc_id: r for r in pieces.corpus_pieces(spark, odd).collect()}
    for doc in table(odd, "documents"):
        ids = own.library.encode(doc["text"] or "")
        row = got[doc["doc_id"]]
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(own.library.decode(ids).encode()).hexdigest()


def test_token_files_round_trip(spark, odd):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)
    library = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        own = token_files.WordTokenizer(file.read())
    for text in scraps(3000):
        assert np.frombuffer(next(own.encode([text])), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
    got = {r.doc_id: tuple(r)[1:] for r in token_files.corpus_token_files(spark, odd).collect()}
    start = 0
    for doc in sorted(table(odd, "documents"), key=lambda d: d["doc_id"]):
        ids = np.array(library.encode(doc["text"] or "", add_special_tokens=False).ids + [token_files.END_ID], "<u4")
        assert got[doc["doc_id"]] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_token_blocks_decode_from_checkpoints():
    ids = (np.random.default_rng(1).zipf(1.3, 700_000) % 5000).astype("<u4")
    blocks = list(token_files.code_file([1, 2], [ids[:300_000].tobytes(), ids[300_000:].tobytes()]))
    frame = pd.DataFrame(blocks, columns=[c.split()[0] for c in token_files.BLOCK_SCHEMA.split(", ")])
    coder = token_files.FrequencyTable(np.frombuffer(frame.symbols[0], "<u4"), np.frombuffer(frame.frequencies[0], "<u4"))
    row = next(frame.itertuples())
    assert (token_files.decode_block(row, coder) == ids).all()
    step = 2 * token_files.CHECKPOINT_STEPS
    assert (token_files.decode_block(row, coder, step) == ids[step * token_files.LANES:]).all()
    damaged = row._replace(checksum=row.checksum ^ 1)  # deliberately corrupted
    with pytest.raises(ValueError, match="checksum"):
        token_files.decode_block(damaged, coder)


def simhash(text, size=3):
    from xxhash import xxh64_intdigest

    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    parts = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups(spark, rows):
    random.seed(2)
    base = [" ".join(random.choices("one two three four five six Seven eight".split(), k=150)) for _ in range(12)]
    texts = base + [b.replace("one two", "one  two", 1) for b in base] + [b + " end" for b in base] + ["", None, "a B"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in fingerprints.near_duplicates(docs).collect()}
    prints = np.array([simhash(t) for t in texts], np.uint64)
    assert [got[i].print & (1 << 64) - 1 for i in range(len(texts))] == prints.tolist()
    near = np.nonzero(np.bitwise_count(prints[:, None] ^ prints) <= 3)
    roots = fingerprints.join_roots(np.arange(len(texts)), *near)
    assert [got[i].component_id for i in range(len(texts))] == roots.tolist()
    odd_rows = [(r.doc_id, r.component_id) for r in fingerprints.near_duplicates(rows).collect()]
    assert sorted(odd_rows) == [(1, 1), (2, 1), (3, 1), (4, 4), (5, 5), (6, 5), (6, 5), (7, 7)]


def test_shards_hold_all_near_pairs(spark):
    random_bits = np.random.default_rng(0)
    base = random_bits.integers(0, 2**64, 1500, dtype=np.uint64)
    base[:700] = base[:700] & np.uint64(2**48 - 1) | np.uint64(5 << 48)  # a quarter that many share
    flips = [base[:500]]
    for _ in range(3):
        flips.append(flips[-1] ^ (np.uint64(1) << random_bits.integers(0, 64, 500, dtype=np.uint64)))
    prints = np.unique(np.concatenate([base, *flips]))
    expected = {frozenset((prints[a], prints[b]))
                for a, b in zip(*np.nonzero(np.bitwise_count(prints[:, None] ^ prints) <= 3)) if a != b}
    table = spark.createDataFrame(pd.DataFrame({"print": prints.view(np.int64)}))
    dealt = fingerprints.deal_shards(table, 3, 50).toPandas()
    assert dealt.groupby("shard").part.nunique().max() > 8
    assert (dealt[dealt.part == 0].groupby("print").size() <= 4).all() and len(expected) > 2000
    found = set()
    for _, shard in dealt.groupby(["shard", "part"]):
        own = shard["print"].to_numpy().view(np.uint64)
        for a, b in fingerprints.near_pairs(own, 3):
            found |= {frozenset(p) for p in zip(own[a], own[b])}
    assert found == expected
    found = set()
    for a, b in fingerprints.near_pairs(prints, 3):
        found |= {frozenset(p) for p in zip(prints[a], prints[b])}
    assert found == expected


def test_benchmark_overlap(spark, small, rows):
    lower = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(lower))
    items = [(str(i["item_id"]), words(i["text"])) for i in table(small, "benchmark")]
    found = 0
    got = {r.doc_id: r for r in decontamination.benchmark_overlap(spark, small).collect()}
    for doc in table(small, "documents"):
        own, hit, ids = words(doc["text"]), set(), set()
        line = " " + " ".join(own) + " "
        for item_id, text in items:
            size = min(13, len(text))
            for window in {tuple(text[i:i + size]) for i in range(len(text) - size + 1)}:
                if f" {' '.join(window)} " in line:
                    ids.add(item_id)
                    hit.update(p for i in range(len(own)) if tuple(own[i:i + size]) == window for p in range(i, i + size))
        row = got[doc["doc_id"]]
        assert (row.n_words, row.n_hit, row.n_items) == (len(own), len(hit), len(ids))
        assert row.items_sha256 == hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest()
        assert row.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(own))
        found += bool(ids)
    assert found
    short = spark.createDataFrame([(9, "same TEXT"), (8, "same text"), (7, None), (6, "?"), (5, "é")], "item_id long, text string")
    got = sorted((r.doc_id, r.n_hit, r["items"]) for r in decontamination.find_passages(rows, short).collect())
    assert got == [(1, 0, []), (2, 0, []), (3, 0, []), (4, 0, []), *[(i, 2, ["8", "9"]) for i in (5, 6, 6)], (7, 1, ["5"])]


def test_benchmark_blocks_keep_every_row(spark, monkeypatch):
    texts = [(None, "red green blue"), (None, "one two"), (None, None), (6, "one two, red green blue"), (6, "one two"), (6, "one two")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    items = spark.createDataFrame([(1, "red green blue"), (2, "one two"), (3, "green blue")], "item_id long, text string")
    whole = sorted(map(str, decontamination.find_passages(docs, items).collect()))
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", 6)
    assert len(list(decontamination.item_blocks(items, "item_id", "text"))) > 3
    assert sorted(map(str, decontamination.find_passages(docs, items).collect())) == whole and len(whole) == len(texts)


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_site_lines_match_sql(spark, scale, request):
    folder = request.getfixturevalue(scale)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{folder}/documents.parquet'")
    expected = sorted(con.execute(site_lines.SITE_LINES_SQL).fetchall())
    assert sorted(map(tuple, site_lines.site_lines(spark, folder).collect())) == expected
    assert any(row[3] for row in expected)


def test_site_lines_keep_copies_and_odd_rows(spark, rows):
    pages = [(i, f"Menu\nstory {i}\n Menu ", "s", "") for i in range(20)] + [(100 + i, "copied story", "s", "") for i in range(50)]
    got = {r.doc_id: r for r in site_lines.drop_site_lines(spark.createDataFrame(pages, DOCS)).collect()}
    assert got[3].text == "story 3" and (got[3].n_lines, got[3].n_dropped) == (3, 2)
    assert got[120].text == "copied story"  # copies count as one page
    kept = site_lines.drop_site_lines(rows)
    assert kept.columns == [*rows.columns, "n_lines", "n_dropped"]
    assert sorted(map(str, kept.select(rows.columns).collect())) == sorted(map(str, rows.collect()))


def test_small_sites_lose_their_menu(spark):
    sizes = {"two": 2, "three": 3, "six": 6, "large": 60}
    pages = [(100 * k + i, f"Menu\nstory {i}" + "\nshared" * (i < 4), site, "")
             for k, (site, n) in enumerate(sizes.items()) for i in range(n)]
    got = {r.doc_id: r.text for r in site_lines.drop_site_lines(spark.createDataFrame(pages, DOCS)).collect()}
    assert [got[k] for k in (0, 100, 200, 205, 300)] == [
        "Menu\nstory 0\nshared", "story 0", "story 0", "story 5", "story 0\nshared"]


def test_long_site_lists_are_joined_by_site(spark, rows):
    pages = [(i, f"Menu {i % 2}\nstory {i}", f"site {i % 2}", "") for i in range(60)] + [(99, None, None, "")]
    docs = spark.createDataFrame(pages, DOCS)
    lists = site_lines.site_boilerplate(docs)
    sent = site_lines.with_site_lists(docs, lists, "source")
    joined = site_lines.with_site_lists(docs, lists, "source", 1, 7)
    assert joined.columns == sent.columns
    assert sorted(map(str, joined.collect())) == sorted(map(str, sent.collect()))
    assert sent.where("size(__dropped) = 1").count() == 60


def test_vector_search(spark):
    values = np.random.default_rng(3).normal(0, 1, (3000, 8)).astype(float)
    values[100:120] = values[100]  # ties
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(values)]
    rows += [(5000, None), (5050, [1.0, None]), (5100, [float("nan")] * 8), (5150, [1.0, 2.0]), (5200, [2.0, 2.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {}
    for r in vector_search.top_products(frame, F.col("vec_id") % 50 == 0).collect():
        got.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    whole = np.floor(values * 256)
    for query in range(0, 3000, 50):
        scores = whole @ whole[query]
        order = [i for i in np.lexsort((np.arange(3000), -scores)) if i != query][:5]
        assert got.pop(query) == {k + 1: (i, scores[i]) for k, i in enumerate(order)}
    assert got == {5150: {1: (5200, 256 * 512 + 512 * 512)}, 5200: {1: (5150, 256 * 512 + 512 * 512)}}
    assert not vector_search.top_products(frame.where("false"), F.lit(True)).collect()


def test_page_text(spark, odd):
    got = {r.page_id: r for r in html_text.page_text(spark, odd).collect()}
    for page in table(odd, "pages"):
        article = re.search(r"<article>(.*?)</article>", page["html"] or "<article></article>", re.S)[1]
        blocks = re.split(r"</?(?:p|h1)>", article.replace("<br>", " "))
        texts = (" ".join(html.unescape(re.sub("<[^>]*>", "", b)).split()) for b in blocks)
        text = "\n".join(filter(None, texts))
        assert (got[page["page_id"]].text, got[page["page_id"]].n_chars) == (text, len(text))


def test_page_text_without_article_element():
    page = """<body class="has-sidebar"><header><h1>Site</h1><nav><a>Home</a></nav></header><div id="cookie-notice">We use
    cookies</div><div class="content"><h1>Title &amp; more</h1><p>One\n two.</p><div class="ad-slot"><div>Buy this</div></div>
    <form><label>Mail</label></form><p>La<b>st</b>.</p></div><aside>Side</aside><section id="comments"><article>I like this
    </article></section><script>var t="<p>x</p>";</script></body><footer>&copy; me</footer>"""
    weights = html_text.Weights()
    assert html_text.main_text(page, weights) == "Title & more\nOne two.\nLast."
    for odd_page, text in ((None, ""), ("", ""), ("plain", "plain"), ("a < b", "a < b"), ("<p>a<p>b", "a\nb"), ("<nav>x", "")):
        assert html_text.main_text(odd_page, weights) == text


def test_page_text_beside_article_cards():
    body, weights = "\n".join(f"Paragraph {i} of a long story." for i in range(9)), html_text.Weights()
    page = "<div>" + "".join(f"<p>{p}</p>" for p in body.split("\n")) + "</div><nav>" + "menu " * 20 + "</nav>{}"
    assert html_text.main_text(page.format("<article>Read this next</article>"), weights) == body
    story = "word " * 40 + "end"
    assert html_text.main_text(page.format(f"<article>{story}</article>"), weights).endswith(story)
    short = "<div>one two three four</div><nav>" + "menu " * 9 + "</nav><article>five six seven</article>"
    assert html_text.main_text(short, weights) == "five six seven"


@pytest.mark.parametrize("job,label,least", [(quality.document_quality, "quality", 0.9), (toxicity.document_toxicity, "toxic", 0.9)])
def test_held_out_accuracy(spark, small, job, label, least):
    got = {r.doc_id: r for r in job(spark, small).collect()}
    assert len(got) == len(table(small, "documents"))
    held = [(got[r["doc_id"]].predicted, r[label]) for r in table(small, "labels") if zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0]
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 5 == 0) and 0 <= r.score <= 1 for i, r in got.items())
    assert sum(a == b for a, b in held) >= least * len(held)


def test_models_take_odd_rows(spark, rows):
    none = spark.createDataFrame([(1, None, None)], "doc_id long, quality int, toxic int")
    lexicon, model = toxicity.learn_lexicon(rows, none), quality.learn_quality(rows, none)
    assert {r.score < 0.5 for r in toxicity.score_toxicity(rows, lexicon).collect()} == {True}
    assert {r.score for r in quality.score_quality(rows, model).collect()} == {0.5}


def test_disguised_words_and_exceptions():
    lexicon = toxicity.Lexicon({" idiot ": 5.0, " mor": 4.0}, {" mor or "}, slope=4.0, middle=0.5)
    assert lexicon.score("you 1D1​оt") == lexicon.score("you IDIOT") > 0.5 > lexicon.score("you idiotic")
    assert lexicon.score("mor or less") < 0.5 < lexicon.score("morón or less")


def test_factorisation_machine_sums_all_pairs():
    text, draw = "Some words and more words!", np.random.default_rng(4)
    size = quality.BUCKETS + len(quality.STATISTICS)
    model = quality.FactorisationMachine(draw.normal(size=size), draw.normal(size=(size, 3)) / 4, 0.1, np.zeros(12), np.ones(12))
    buckets, statistics = quality.describe(text, None)
    at = [*buckets, *range(quality.BUCKETS, size)]
    x = [*[1 / np.sqrt(len(buckets))] * len(buckets), *model.values(statistics)]
    pairs = sum(model.vectors[at[i]] @ model.vectors[at[j]] * x[i] * x[j] for i in range(len(at)) for j in range(i))
    margin = 0.1 + sum(model.weights[a] * v for a, v in zip(at, x)) + pairs
    assert model.score(text, None) == pytest.approx(1 / (1 + np.exp(-margin)))


def test_personal_data(spark, rows):
    text = "mail a.b@c.org, 10.0.0.255 or 10.0.0.256; card 4111 1111 1111 1111 not 4111111111111112, tel +1 (202) 555-0143"
    found = {kind: text[a:b] for kind, a, b in personal_data.known_forms(text)}
    assert found == {"email": "a.b@c.org", "ip": "10.0.0.255", "card": "4111 1111 1111 1111", "phone": "+1 (202) 555-0143"}
    docs = [(i, f"please call Ann at +1 202 555 01{i:02} today", "", "") for i in range(12)]
    docs += [(50, "please call Ann at 5550177-x today", "", ""), (51, "version was 5550177 today", "", "")]
    got = {r.doc_id: r for r in personal_data.find_personal_data(spark.createDataFrame(docs, DOCS)).collect()}
    assert [docs[12][1][s.start:s.end] for s in got[50].learned] == ["5550177-x"] and got[50].learned[0].kind == "phone"
    assert not got[51].learned and not got[3].learned and len(got[3].found) == 1
    assert len(personal_data.find_personal_data(rows).collect()) == len(ODD)


def test_discovered_identifiers_teach_patterns(spark):
    numbers = [f"+1 202 555 01{i:02}" for i in range(40)]  # made up, as are the codes
    codes = [f"55501{i:02}-x" for i in range(8)]
    texts = [f"call Ann {n} or phone Bob {n} or ring Cid {n}" for n in numbers + codes]
    texts += [f"then reach Dee {c} now" for c in [*codes, "7770001-y"]] + [f"the version was 99900{i}-z" for i in range(9)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [(s.kind, texts[r.doc_id][s.start:s.end]) for s in r.learned]
           for r in personal_data.find_personal_data(docs).collect()}
    assert got[56] == [("phone", "7770001-y")] and not any(got[i] for i in range(57, 66))


def test_empty_tables(spark, rows):
    none = rows.where("false")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (pieces.piece_digests(none), fingerprints.near_duplicates(none), site_lines.drop_site_lines(none),
                   decontamination.find_passages(none, items), personal_data.find_personal_data(none),
                   toxicity.score_toxicity(none, toxicity.learn_lexicon(none, labels)),
                   quality.score_quality(none, quality.learn_quality(none, labels))):
        assert result.collect() == []
