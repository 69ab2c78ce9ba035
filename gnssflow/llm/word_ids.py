"""Token ids of whole texts, with the distinct words of many texts encoded once.

A byte-level tokenizer never joins characters across a single blank or line break
between two words, so texts are cut there.  Their distinct words go through the tokenizer
file's own pre-tokenizer and model, and the ids are put together again by array operations.
Texts with runs of white space that a cut could split are encoded whole, and so are texts that
hold one of the tokenizer's added tokens, such as an end-of-text mark, and all texts if the
tokenizer has tokens that join line breaks to other characters.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Punctuation that often ends a word; it is always a token of its own there.
ENDINGS = ".,;:!?"
#: Two white-space characters followed by another or by the end.
RUN_OF_BLANKS = re.compile(r"\s\s(?:\s|\Z)")
#: Words per call of the tokenizer's model.
WORDS_PER_CALL = 50
#: Results of a tokenizer held at once; they take far more memory than their ids.
RESULTS_AT_ONCE = 256
#: Parts of a group of texts; split words and ids are held for one part at a time.
PARTS = 16
TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2


def default_tokenizer() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class _Alphabet(dict):
    """How the tokenizer's pre-tokenizer writes each character, as a ``str.translate`` table."""

    def __init__(self, split):
        super().__init__()
        self.split = split

    def __missing__(self, code: int) -> str:
        self[code] = "".join(part for part, _ in self.split(chr(code)))
        return self[code]


def gather(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The stretches of ``data`` with these starts and lengths, one after the other."""
    shifts = starts - (np.cumsum(lengths) - lengths)
    return data[np.arange(lengths.sum()) + np.repeat(shifts, lengths)]


def strings(values: pa.StringArray) -> list[str]:
    """Like ``to_pylist``, which takes several times as long."""
    return values.to_numpy(zero_copy_only=False).tolist()


def ids_one_after_another(tokenizer, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in one array, and how many each text has."""
    ids, lengths = [np.empty(0, "<u4")], [np.empty(0, np.int64)]
    for i in range(0, len(texts), RESULTS_AT_ONCE):
        found = [x.ids for x in tokenizer.encode_batch_fast(texts[i:i + RESULTS_AT_ONCE], add_special_tokens=False)]
        ids.append(np.fromiter(chain.from_iterable(found), "<u4"))
        lengths.append(np.fromiter(map(len, found), np.int64))
    return np.concatenate(ids), np.concatenate(lengths)


class WordIds:
    """Encodes texts in groups of about ``limit`` characters, which bounds the memory it needs."""

    def __init__(self, tokenizer_path: str, limit: int = 1 << 23):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer, self.limit = Tokenizer.from_file(tokenizer_path), limit
        if self.tokenizer.normalizer is not None:
            raise ValueError("a tokenizer with a normalizer can't be cut at blanks")
        self.model = Tokenizer(self.tokenizer.model)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.alphabet = _Alphabet(self.tokenizer.pre_tokenizer.pre_tokenize_str)
        self.blank, self.line = self.alphabet[ord(" ")], self.alphabet[ord("\n")]
        spaces = "".join(self.alphabet[ord(char)] for char in " \t\n\v\f\r\xa0")
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        self.cuts = not any(self.line in token and token.strip(spaces) for token in vocabulary)
        self.first = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.first[[i for token, i in vocabulary.items() if token.startswith((self.blank, self.line))]] = True

    def letters(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words of letters alone, which need no search for places to split, and where each begins."""
        calls = []
        for i in range(0, len(words), WORDS_PER_CALL):
            text = (" " + " ".join(words[i:i + WORDS_PER_CALL])).replace(" \n", "\n")
            calls.append(text.replace(" ", self.blank).replace("\n", self.line) if text.isascii()
                         else text.translate(self.alphabet))
        ids, _ = ids_one_after_another(self.model, calls)
        # No token joins letters to a blank or line break after them, so each word's ids begin
        # with the next token that begins with one.
        starts = np.flatnonzero(self.first[ids])
        if len(starts) != len(words):
            raise ValueError("a tokenizer with tokens of several words can't be cut at blanks")
        return ids, starts

    def distinct_words(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of distinct words, with the start and length of each word's ids.

        Words after a line break begin with it, all others follow a blank that isn't written.
        """
        stems = pc.utf8_rtrim(words, ENDINGS)
        plain = pc.utf8_is_alpha(pc.utf8_ltrim(stems, "\n"))
        forms = stems.filter(plain).dictionary_encode()
        data, starts = self.letters(strings(forms.dictionary))
        # Parts are stems, then whatever else occurs; a word is a stem and an ending, or one other part.
        others = {"": 0}

        def part(text: str) -> int:
            return others.setdefault(text, len(others))

        is_plain = plain.to_numpy(zero_copy_only=False)
        parts = np.full((len(words), 2), len(starts))
        parts[is_plain, 0] = forms.indices.to_numpy()
        tails = (pc.binary_length(words).to_numpy() - pc.binary_length(stems).to_numpy()) * is_plain
        ended = np.flatnonzero(tails)
        parts[ended, 1] += np.array([part(word[-n:]) for word, n in zip(
            strings(words.take(pa.array(ended))), tails[ended].tolist())], dtype=np.int64)
        parts[~is_plain, 0] += np.array([part(word if word.startswith("\n") else " " + word)
                                         for word in strings(words.filter(pc.invert(plain)))], dtype=np.int64)
        rest, rest_lengths = ids_one_after_another(self.tokenizer, list(others))
        lengths = np.concatenate([np.diff(starts, append=len(data)), rest_lengths])
        data = np.concatenate([data, rest])
        ids = gather(data, (np.cumsum(lengths) - lengths)[parts.ravel()], lengths[parts.ravel()])
        lengths = lengths[parts].sum(axis=1)
        return ids, np.cumsum(lengths) - lengths, lengths

    def split(self, texts: list[str]) -> tuple[list[bool], pa.Int32Array, pa.DictionaryArray]:
        """Whether each text can be cut, where the words of those that can begin, and their words."""
        # A line break before the text gives its first word the form of the others.
        cut = [self.cuts and not RUN_OF_BLANKS.search("\n" + text) and not any(token in text for token in self.added)
               for text in texts]
        words = pc.split_pattern(pa.array(["\n" + text.replace("\n", " \n") for text in compress(texts, cut)],
                                          pa.string()), " ")
        return cut, words.offsets, words.flatten().dictionary_encode()

    def encode_group(self, parts: list[list[str]]) -> Iterator[bytes]:
        """Ids of the texts in all parts.  Only words are shared by the parts; ids are put together part by part."""
        cuts, offsets, words = zip(*map(self.split, parts))
        words = pa.chunked_array(words).unify_dictionaries().chunks
        ids, starts, lengths = self.distinct_words(words[0].dictionary)
        for texts, cut, edges, coded in zip(parts, cuts, offsets, words):
            order = coded.indices.to_numpy()
            ends = np.append(0, np.cumsum(lengths[order]))[edges.to_numpy()].tolist()
            data = gather(ids, starts[order], lengths[order]).tobytes()
            places = zip(ends, ends[1:])
            for text, is_cut in zip(texts, cut):
                if is_cut:
                    a, b = next(places)
                    yield data[4 * a + 4:4 * b]
                else:
                    yield np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Ids of each whole text as little-endian uint32 bytes; null has none."""
        parts, size = [[]], 0
        for text in texts:
            parts[-1].append(text or "")
            size += len(parts[-1][-1])
            if size >= self.limit:
                yield from self.encode_group(parts)
                parts, size = [[]], 0
            elif size >= len(parts) * self.limit / PARTS:
                parts.append([])
        yield from self.encode_group(parts)

    def encode(self, text: str | None) -> bytes:
        return next(self.encode_all([text]))


@lru_cache(maxsize=1)
def shared_word_ids(tokenizer_path: str) -> WordIds:
    """One encoder per worker process, so that the tokenizer file is read once."""
    return WordIds(tokenizer_path)
