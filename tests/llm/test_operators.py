"""Operators on small tables with nulls, empty and repeated texts, and clashing columns."""

import random
import time
import zlib

import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gnssflow.llm import (decontamination, fixity, line_dedup, main_text, near_copies, neighbours, packing,
                          sharding, token_files, toxicity)
from gnssflow.llm.common import BATCH_BYTES_CONF

LONG = " ".join(f"w{i}" for i in range(60))
# Made-up texts; the last column's name clashes with what operators add.
ROWS = [(0, LONG, 1), (1, LONG + " more", 1), (2, None, 1), (3, "", 1), (4, "short one", None), (5, LONG, 1),
        (6, f"Intro\n{LONG}\nA line of its own, long enough.", 1), (7, "short one", 1), (7, "short one", 1)]
SCHEMA = "doc_id long, text string, score int"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_sharding(spark, docs):
    keys = spark.range(4000)
    places = keys.select(*(sharding.rendezvous_shard(F.col("id"), weights).alias(name) for name, weights in {
        "a": {0: 1, 1: 1, 2: 2}, "b": {0: 1, 1: 1, 2: 2, 3: 1}}.items())).collect()
    assert all(r.a == r.b or r.b == 3 for r in places)
    assert 0.45 < sum(r.a == 2 for r in places) / 4000 < 0.55
    slots = sharding.number_slots(docs.select("doc_id", F.lit(1).alias("shard"))).select("slot").collect()
    assert sorted(r.slot for r in slots) == list(range(len(ROWS)))


def test_near_copies(docs, empty):
    found = {r.doc_id: (r.component_id, r.kept) for r in near_copies.near_copies(docs).collect()}
    assert found == {0: (0, True), 1: (0, False), 2: (2, True), 3: (3, True), 4: (4, True), 5: (0, False),
                     6: (0, False), 7: (4, False)}
    assert near_copies.near_copies(empty).count() == 0


def test_line_dedup(docs, empty):
    found = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert found[0] == LONG and found[5] == "" and found[2] is None and found[3] == ""
    assert found[6] == "Intro\nA line of its own, long enough."
    assert found[1] == LONG + " more" and found[4] == "short one" and found[7] == ""
    assert line_dedup.drop_repeated_lines(empty).count() == 0


def test_short_lines_are_compared_across_documents(spark):
    # Made-up lines, and whether the second of a pair repeats the first.
    pairs = [("Les.", "Les.", True), ("Moi.", "Toi.", False), ("Read more here", "Read more, here", True),
             ("Print this page", "Paint this pages", False),
             ("Sign up for our letter now", "Sign up for our better now", True),
             ("Copyright by the authors, all rights reserved", "copyright by the author, all rights reserved", True)]
    rows = [(2 * i + j, line) for i, pair in enumerate(pairs) for j, line in enumerate(pair[:2])]
    found = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [found[2 * i + 1] == "" for i in range(len(pairs))] == [repeated for _, _, repeated in pairs]
    assert all(found[2 * i] for i in range(len(pairs)))


def test_lines_stay_unless_a_line_that_stays_is_near(spark):
    # Made-up lines: chains in which neighbours differ by few edits, unrelated lines with a common half, and copies.
    rng, lines = random.Random(7), []
    for length in (15, 30, 50, 90, 120):
        line = "".join(rng.choice("abcdefghij ") for _ in range(length - 1)) + "."
        for _ in range(12):
            at = rng.randrange(len(line) - 1)
            line = line[:at] + rng.choice("XYZ") + line[at + 1:]
            lines.append(line)
    lines += ["The same beginning of many lines of one site, " + "".join(rng.choice("abcdefghij") for _ in range(40))
              for _ in range(40)]
    rng.shuffle(lines)
    lines += lines[:10]
    docs = spark.createDataFrame(list(enumerate(lines)), "_dropped long, text string") \
        .withColumn("doc_id", F.col("_dropped"))
    found = {r.doc_id for r in line_dedup.drop_repeated_lines(docs).where("text <> ''").collect()}

    def distance(a: str, b: str) -> int:
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    kept = []
    for i, line in enumerate(lines):
        if not any(distance(line, lines[k]) <= (1 if min(len(line), len(lines[k])) < 20 else 2) for k in kept):
            kept.append(i)
    assert found == set(kept) and len(kept) > 50


def test_near_lines_of_all_lengths_share_a_key(spark):
    rng, rows = random.Random(4), []
    for length in [*range(10, 101)] * 12:
        line = other = "".join(rng.choice("abcdefgh ") for _ in range(length))
        for _ in range(2):
            at, gone = rng.randint(0, len(other)), rng.randint(0, 1)
            other = other[:at] + rng.choice(["", "x", "a"]) + other[at + gone:]
        rows.append((line, other))
    near = spark.createDataFrame(rows, "a string, b string").where(line_dedup.near_lines(F.col("a"), F.col("b")))
    assert near.count() > 900
    assert near.where(F.least(F.length("a"), F.length("b")) >= line_dedup.ONE_EDIT_CHARS).where(~F.arrays_overlap(
        line_dedup.segment_keys(F.col("a")), line_dedup.segment_keys(F.col("b")))).count() == 0


def test_only_buckets_of_several_lines_are_kept(spark):
    members = spark.createDataFrame([(1, "a"), (2, "c"), (2, "b"), (3, "d"), (3, "d"), (4, "b")], "key long, me string")
    assert sorted(line_dedup.crowded(members).select("key", "me", "first").collect()) == [(2, "b", "b"), (2, "c", "b")]


def test_edit_distance(spark):
    pairs = spark.createDataFrame([("abcdef", "abxdef"), ("abcdef", "bcdefg"), ("abcdef", "fedcba"), ("é", ""),
                                   ("", ""), ("aaaa", "aabbaa"), ("abcabc", "cabcab")], "a string, b string")
    for edits in (1, 2):
        near = line_dedup.edit_distance_within(F.col("a"), F.col("b"), edits)
        assert pairs.where(near != (F.levenshtein("a", "b") <= edits)).count() == 0


def test_pieces_are_found_in_all_strings_within_two_edits(spark):
    line = "".join(chr(97 + i * i % 23) for i in range(75)) + "é end"
    edited = [line[:i] + x + line[i + gone:j] + y + line[j + 1:] for i in range(0, 78, 7) for j in range(i + 1, 80, 5)
              for x, gone in (("", 1), ("Z", 0), ("Z", 1)) for y in ("", "YY", "Y")]
    pairs = spark.createDataFrame([(line, other) for other in edited], "a string, b string") \
        .where(F.levenshtein("a", "b") <= 2)
    assert pairs.count() > 500
    for one, other in (("a", "b"), ("b", "a")):
        assert pairs.where(~line_dedup.shares_pieces(F.col(one), F.col(other))).count() == 0
    swapped = spark.createDataFrame([("new " + line, line + " old")], "a string, b string")
    assert swapped.where(line_dedup.shares_pieces(F.col("a"), F.col("b"))).count() == 0


def test_passages(spark, docs, empty):
    items = spark.createDataFrame([(1, " ".join(f"W{i}" for i in range(20, 35))), (2, None), (3, "short, one"),
                                   (4, "w3 w2 w1")], "item_id long, text string")
    found = {r.doc_id: r for r in decontamination.contamination(docs, items).collect()}
    assert [(found[i].n_words, found[i].n_hit, found[i].n_items) for i in (0, 2, 4, 7)] \
        == [(60, 15, 1), (0, 0, 0), (2, 2, 1), (2, 2, 1)]
    loose = decontamination.find_passages(docs.where("doc_id = 0"), items, slack=2).first()
    assert {p.item_id for p in loose.passages} == {1, 4}
    assert decontamination.contamination(empty, items).count() == 0


def test_packing_and_token_files(spark, docs, empty, tmp_path):
    pieces = packing.pack_documents(docs, capacity=50).collect()
    assert max(p.offset + p.length for p in pieces) <= 50
    token_files.write_token_files(docs, str(tmp_path / "ids"))
    read = token_files.read_token_files(spark, str(tmp_path / "ids")).orderBy("start").collect()
    assert sum(p.length for p in pieces) == sum(len(r.ids) // 4 for r in read)
    assert [r.doc_id for r in read] == sorted(r[0] for r in ROWS)
    assert packing.pack_documents(empty).count() == 0


def test_neighbours(spark):
    rows = [(i, [float(i), 1.0]) for i in range(12)] + [(12, None), (13, [0.0, 0.0]), (14, [float("nan"), 1.0]),
                                                        (15, [1.0, None]), (16, [0.0, 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(vectors, F.col("vec_id") == 0, k=3).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in found] == [(16, 0.0), (1, 1.0), (2, 2.0)]
    assert neighbours.nearest(vectors.limit(0), F.lit(True)).count() == 0


def test_fixity(spark):
    rows = [(f"f{i % 3}", i * 70_000, f"record {i}".encode()) for i in range(200)]
    ours = spark.createDataFrame(rows, "file string, offset long, content binary")
    # One record damaged, one lost and one added, for the test.
    changed = [*rows[:50], (rows[50][0], rows[50][1], b"damaged"), *rows[52:], ("f9", 0, b"new")]
    theirs = spark.createDataFrame(changed, ours.schema)
    found = {(r.file, r.offset): r.problem for r in fixity.audit_replicas(ours, theirs).collect()}
    assert found == {rows[50][:2]: "changed", rows[51][:2]: "missing", ("f9", 0): "extra"}
    assert fixity.audit_replicas(ours, ours).count() == 0


def test_main_text_drops_what_all_pages_share(spark):
    pages = [(i, "http://h.example/", f"<div>Story {i}</div><div>Read more of our site</div>") for i in range(12)]
    pages += [(20, None, None), (21, "http://other.example", "<p>Read more of our site")]
    found = {r.page_id: r.text for r in main_text.extract_main_text(
        spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found[3] == "Story 3" and found[20] == "" and found[21] == "Read more of our site"


def test_main_text_of_hosts_with_few_pages(spark):
    menu = "<div><ul><li>Home<li>About us</ul></div>"
    pages = [(i, "http://two.example/", f"{menu}<div><p>Story {i} is longer than the menu</div>") for i in range(2)]
    pages += [(5 + i, "http://copies.example/", f"<h1>Title {i}</h1><p>The same long story on both pages") for i in range(2)]
    pages += [(9, "http://single.example/", f"{menu}<p>Story")]
    found = {r.page_id: r.text for r in main_text.extract_main_text(
        spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found[1] == "Story 1 is longer than the menu"
    assert found[5] == "Title 0\nThe same long story on both pages"
    assert found[9] == "Home\nAbout us\nStory"


def test_article_inside_forms_and_marked_elements():
    # Made-up pages; each maps to the blocks of its article.
    pages = {
        "<body><form><h1>Title</h1><p>The whole page is a form.</p></form>": ["Title", "The whole page is a form."],
        "<p>A story of some length.</p><form>Name <input></form>": ["A story of some length."],
        '<p>Text of a story</p><div><span class="ad"><span>x</span> Buy now</span></div>': ["Text of a story"],
        '<p>We read <a class="related">the report</a> today</p>': ["We read the report today"],
        '<p>We read <a class="related">the report</a></p>': ["We read the report"],
        '<p>The story ends. <a class="share">Send</a></p>': ["The story ends."],
        '<p>One. <a class="share">Send<p>Two is open': ["One.", "Two is open"],
        '<div>A story that is long</div><span class="promo"><div>Buy</div></span><p>End': ["A story that is long", "End"],
        "<p>Text<!-- a > b": ["Text"], "a > b <!-- c": ["a > b"], "1 < 2 <b": ["1 < 2 <b"],
    }
    for page, blocks in pages.items():
        assert [text for _, text in main_text.read_page(page)[0]] == blocks, page


def test_deep_and_broken_pages_take_time_in_proportion(spark):
    deep = "<div>" * 600 + "Story {}" + "</div>" * 600 + "<p>Menu of the site"
    found = main_text.extract_main_text(spark.createDataFrame(
        [(i, "http://deep.example/", deep.format(i)) for i in range(12)], "page_id long, url string, html string"))
    assert {r.text for r in found.collect()} == {f"Story {i}" for i in range(12)}
    for broken in ("<a ", "<div>", '<i class="ad">', "<article>x", '<div class="ad">x', "<p>x<form>", "</div>", "<!", '<b "'):
        started = time.process_time()
        main_text.read_page(broken * 100_000)
        assert time.process_time() - started < 10, broken


def test_template_text_counts_at_its_node_only(spark):
    page = "<ul><li>Home</ul><section><h2>{}</h2><p>Story {}</section>"
    pages = [(i, "http://h.example/", page.format("Home" if i == 5 else f"Title {i}", i)) for i in range(12)]
    found = {r.page_id: r.text for r in main_text.extract_main_text(
        spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found[5] == "Home\nStory 5" and found[6] == "Title 6\nStory 6"


def test_toxicity(spark, empty):
    # Made-up insults; every fourth document is toxic.
    texts = [(i, " ".join(f"plain{(i * 31 + j * 97) % 4001}" for j in range(20)) + " you grobian" * (i % 4 == 0))
             for i in range(400)]
    docs = spark.createDataFrame([*texts, (900, "you grobean"), (901, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    scored = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).collect()}
    assert all((scored[i] >= 0.5) == (i % 4 == 0) for i in range(400))
    assert scored[900] >= 0.5 > scored[901]
    assert toxicity.fit_toxicity(empty, labels.limit(0)).lexicon.entries == {}


def test_quoted_words():
    # Made-up sentences; words in quotation marks are written in capitals.
    for text in ('he said "A B" c', 'a ("B C") d', "„A B“ c “D” e", "«A» b", 'open " a b\nc "D"', "“ a b", "x",
                 'w "' + "A " * 5000 + 'B" c'):
        words = text.split()
        inside = {i for i, word in enumerate(words) if word.strip("\"“”„«»()").isupper()}
        assert {i for i in toxicity.quoted_words(text) if words[i].strip('"“”')} == inside, text[:40]
    started = time.process_time()
    toxicity.quoted_words('say "word" or “ ' * 100_000)
    assert time.process_time() - started < 5


def test_one_misspelled_term_makes_a_text_toxic(spark):
    # Made-up insults; toxic texts are few and repeat them.
    texts = [(i, " ".join(f"plain{(i * 31 + j * 97) % 4001}" for j in range(20)) + " grobian" * 3 * (i % 20 == 0))
             for i in range(2000)]
    docs = spark.createDataFrame([*texts, (9000, "what a grobean"), (9001, 'the word "grobian" is old')],
                                 "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 20 == 0)) for i in range(2000)], "doc_id long, toxic int")
    scored = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).collect()}
    assert scored[9000] >= 0.5 > scored[9001]
    assert all((scored[i] >= 0.5) == (i % 20 == 0) for i in range(2000))


def test_texts_that_share_a_word_are_no_copies(spark):
    # Made-up insults; the word that all texts share has a smaller checksum than their other words.
    shared = min((f"shared{i}" for i in range(200_000)), key=lambda word: zlib.crc32(word.encode()))
    texts = [(i, f"{shared} " + " ".join(f"plain{(i * 31 + j * 97) % 4001}" for j in range(20))
              + " grobian" * (i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    assert "grobian" in toxicity.fit_toxicity(docs, labels).lexicon.entries


@pytest.mark.parametrize("limit, most", [("64m", 9), ("3000000b", 3)])
def test_pipeline_hands_texts_to_python_in_small_batches(spark, limit, most):
    def sizes(batches):
        for batch in batches:
            yield pd.DataFrame({"n": [len(batch)]})

    before = spark.conf.get(BATCH_BYTES_CONF)
    spark.conf.set(BATCH_BYTES_CONF, limit)
    try:
        texts = spark.range(20, numPartitions=1).select(F.col("id").alias("doc_id"),
                                                        F.repeat(F.lit("ab cd "), 175_000).alias("text"))
        corpus_pipeline.pack_sequences(spark, texts, "")
        found = [row.n for row in texts.mapInPandas(sizes, "n int").collect()]
    finally:
        spark.conf.set(BATCH_BYTES_CONF, before)
    assert sum(found) == 20 and max(found) <= most
