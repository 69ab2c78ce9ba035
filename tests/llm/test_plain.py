"""Parts that need no Spark, against brute force or as exact round trips."""

import random
import tracemalloc

import numpy as np
import pytest
from tokenizers import Tokenizer

from gnssflow.llm.id_coder import Predictor, decode_block, encode_block
from gnssflow.llm.main_text import match_trees, read_page, tree_of
from gnssflow.llm.near_copies import shingle_sets
from gnssflow.llm.neighbours import rank_by_footrule
from gnssflow.llm.packing import plan_sequences
from gnssflow.llm.toxicity import Lexicon, Matcher
from gnssflow.llm.word_ids import WordIds, default_tokenizer


def test_word_ids_equal_whole_encoding():
    words, tokenizer = WordIds(default_tokenizer(), limit=3), Tokenizer.from_file(default_tokenizer())
    for text in ["", " ", "a  ", "a   b", "a \n b", "\n\n a  b\t c", "it's 'tis 12 3a <|endoftext|> x", "a<|endoftext|>",
                 "é ñ\x1c b\n", "a\n  b", "one two three, four. one two"]:
        assert list(memoryview(words.encode(text)).cast("I") if text else []) \
            == tokenizer.encode(text, add_special_tokens=False).ids


def test_words_of_many_texts_are_encoded_once():
    words, tokenizer = WordIds(default_tokenizer()), Tokenizer.from_file(default_tokenizer())
    calls, letters = [], words.letters
    words.letters = lambda found: calls.extend(found) or letters(found)
    texts = ["one two, three", None, "two. (three)\none", "", "a  b \n", "été two!\nthree <|endoftext|>", "two été's\n\ntwo"]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in words.encode_all(texts)] \
        == [tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts]
    assert len(calls) == len(set(calls)) and calls.count(" two") + calls.count("two") == 1


def test_encoding_holds_a_part_of_the_ids_at_once():
    words, results = WordIds(default_tokenizer(), limit=1 << 20), []

    class Counting:
        def __init__(self, tokenizer):
            self.tokenizer = tokenizer

        def encode_batch_fast(self, texts, **options):
            results.append(len(texts))
            return self.tokenizer.encode_batch_fast(texts, **options)

    words.model, words.tokenizer = Counting(words.model), Counting(words.tokenizer)
    texts = [" ".join(f"w{(i * j) % 5000}" for j in range(200)) for i in range(1000)]
    tracemalloc.start()
    try:
        size = sum(map(len, words.encode_all(texts)))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 2 * size and max(results) <= 256


def test_coder_predicts_each_id_once(monkeypatch):
    predicted, guesses = [], Predictor.guesses
    monkeypatch.setattr(Predictor, "guesses", lambda self, before, last: predicted.append(last.size) or guesses(self, before, last))
    ids = np.random.default_rng(3).integers(0, 50, 6400)
    data = encode_block(ids)
    assert sum(predicted) == len(ids)
    assert np.array_equal(decode_block(data), ids) and sum(predicted) == 2 * len(ids)


@pytest.mark.parametrize("n", [0, 1, 63, 64, 129, 5000])
def test_coder_round_trip_and_damage(n):
    rng = np.random.default_rng(n)
    for ids in (rng.integers(0, 50257, n), np.zeros(n, int), rng.zipf(1.3, n) % 50257):
        data = encode_block(ids)
        assert (decode_block(data) == ids).all()
    if n > 1:
        with pytest.raises(ValueError):
            decode_block(data[:-1])
        with pytest.raises(ValueError):  # one flipped bit, made for the test
            decode_block(data[:20] + bytes([data[20] ^ 1]) + data[21:])


def test_plan_covers_every_piece():
    rng = random.Random(1)
    for _ in range(100):
        counts = {}
        for _ in range(rng.randint(0, 200)):
            size = rng.randint(1, 30)
            counts[size] = counts.get(size, 0) + 1
        plan, packed = plan_sequences(counts, 30), {}
        for combination, times in plan:
            assert sum(combination) <= 30
            for size in combination:
                packed[size] = packed.get(size, 0) + times
        assert {k: v for k, v in packed.items() if v} == counts
    assert sum(n for _, n in plan_sequences({6: 2, 5: 2, 4: 2, 3: 1, 7: 1}, 10)) == 4


def test_matcher_against_edit_distance():
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    rng, entries = random.Random(2), ["abcab", "bacca", "ccabab", "ab"]
    matcher = Matcher(Lexicon(dict.fromkeys(entries, False)))
    for _ in range(5000):
        word = "".join(rng.choice("abc") for _ in range(rng.randint(1, 8)))
        near = len(word) >= 5 and any(len(e) >= 5 and distance(word, e) == 1 for e in entries)
        assert matcher.match(word) == (1 if word in entries else 2 if near else 0), word


def test_quoted_terms_weigh_apart():
    matcher = Matcher(Lexicon({"grobian": False}))
    abuse, _, quoted = matcher.features("You grobian!")
    assert abuse > 0 and quoted == 0
    abuse, _, quoted = matcher.features('The word "grobian" is old.')
    assert abuse == 0 and quoted > 0
    assert matcher.features(None) == (0, 0, 0)


def test_footrule_ranking():
    rng = np.random.default_rng(3)
    orders = np.array([rng.permutation(12)[:5] for _ in range(40)])
    places = np.full((40, 12), 5)
    places[np.arange(40)[:, None], orders] = np.arange(5)
    best = rank_by_footrule(orders, orders[:3], 12, 7)
    for query in range(3):
        exact = np.abs(places - places[query]).sum(axis=1)
        assert sorted(exact[best[query]]) == sorted(exact)[:7]


def test_short_and_empty_shingle_sets():
    sets = shingle_sets([None, "", " \n", "A b", "a  B", "b a", "a b c d e", "a b c d e f"])
    assert [len(s) for s in sets] == [0, 0, 0, 1, 1, 1, 1, 2]
    assert sets[3] == sets[4] != sets[5]


def test_page_reading():
    page = ("<nav><a>menu</a></nav><article><h1>T &amp; U</h1><p>one<br>two<p>thr<b>ee</b>"
            "<div class='comments'>no</div><script>'</p>'</script></article><footer>end")
    assert [text for _, text in read_page(page)[0]] == ["T & U", "one two", "three"]
    assert read_page("plain &lt;") == ([("", "plain <")], {""})


def test_names_of_layouts_leave_the_article():
    def texts(page):
        return [text for _, text in read_page(page)[0]]

    story, side = "<p>A story of some length", "<div class='sidebar'>side</div>"
    for page in [f"<body class='has-sidebar'>{story}</p>{side}", f"<article class='post has-comments'>{story}</article>",
                 f"<p>Our site, since 1999</p><div class='with-sidebar'><article>{story}</article>{side}</div>",
                 f"<div class='content-sidebar'><div>{story}</div>{side}</div>"]:
        assert texts(page) == ["A story of some length"], page
    assert texts(f"<div>{story}</div><div id='comments'><article>One</article><article>Two</article></div>") \
        == ["A story of some length"]


def test_tree_matching_skips_inserted_nodes():
    template, page = (tree_of(["", *paths]) for paths in (["/a", "/a/b", "/a/c"], ["/a", "/a/b", "/a/x", "/a/c"]))
    size, places = match_trees(template, page)
    assert size == 4 and places["/a/c"] == "/a/c" and "/a/x" not in places
