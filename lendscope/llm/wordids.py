"""Token ids of whole texts under a word-level tokenizer, encoding each new word only once."""

from __future__ import annotations

import os
import re
from codecs import charmap_decode
from collections import defaultdict
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

#: Words that a worker remembers; beyond it, it forgets all and starts again.
REMEMBERED = 800_000
MARKS = b".,;:!?"
SPACES = bytes(32 if 9 <= b <= 13 else b for b in range(256))
SMALL_LETTERS = SPACES.lower()
#: Letters that any tokenizer knows as such.
LATIN = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
#: The characters by which byte-level tokenizers write bytes: the byte's own if it's visible, else one from 256 on.
HIDDEN = [*range(33), *range(127, 161), 173]
BYTE_CHARACTERS = "".join(chr(256 + HIDDEN.index(b) if b in HIDDEN else b) for b in range(256))


def numbering() -> defaultdict:
    """A dictionary that numbers new keys from 0."""
    numbers = defaultdict()
    numbers.default_factory = numbers.__len__
    return numbers


def newest(numbers: dict, count: int) -> list:
    """The last `count` keys, oldest first."""
    return list(islice(reversed(numbers), count))[::-1]


def gather(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs of `flat` with these starts and sizes, joined."""
    ends = np.cumsum(sizes)
    return flat[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)]


def distinct_words(texts: list[bytes]) -> tuple[np.ndarray, list[bytes], np.ndarray]:
    """The words of texts that are separated by spaces: a number for each, what the numbers stand for, and words per text."""
    split = pc.split_pattern(pa.array(texts, pa.large_binary()), " ")
    coded = split.flatten().dictionary_encode()
    numbers, words = coded.indices.to_numpy(), coded.dictionary.to_numpy(zero_copy_only=False).tolist()
    filled = numbers != (words.index(b"") if b"" in words else -1)
    before = np.concatenate([[0], np.cumsum(filled)])
    return numbers[filled], words, np.diff(before[split.offsets.to_numpy()])


def model_ids(tokenizer: Tokenizer, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of words that a byte-level tokenizer leaves whole, end to end, and how many each has."""
    tokenize = tokenizer.model.tokenize
    written = charmap_decode("\n".join(words).encode(), "strict", BYTE_CHARACTERS)[0].split(BYTE_CHARACTERS[10])
    ids = [[token.id for token in tokenize(word)] for word in written[:len(words)]]
    return (np.fromiter(chain.from_iterable(ids), dtype="<u4"), np.fromiter(map(len, ids), dtype=np.int64, count=len(ids)))


class Runs:
    """Numbered runs of ids in one array."""

    def __init__(self):
        self.flat, self.sizes, self.starts = np.zeros(0, dtype="<u4"), *np.zeros((2, 0), dtype=np.int64)

    def add(self, ids: np.ndarray, sizes: np.ndarray, order: np.ndarray | None = None) -> None:
        """Add runs of these sizes that lie end to end in `ids`; `order` gives them other numbers than their order there."""
        starts = np.cumsum(sizes) - sizes + len(self.flat)
        if order is not None:
            starts[order], sizes[order] = starts.copy(), sizes.copy()
        self.flat = np.append(self.flat, ids)
        self.sizes, self.starts = np.append(self.sizes, sizes), np.append(self.starts, starts)

    def take(self, numbers: np.ndarray) -> np.ndarray:
        return gather(self.flat, self.starts[numbers], self.sizes[numbers])


class WordIds:
    """Ids of texts whose tokenizer starts anew at white space and marks the last token of a word by `</w>`.

    A word is cut into its stem and the punctuation after it, and stems are small-lettered, which the
    tokenizer does as well. So far fewer than all words have to be encoded, and the stems are the
    terms by which texts can be compared.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.last = np.zeros(self.tokenizer.get_vocab_size(), dtype=bool)
        self.last[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        self.forget()

    def forget(self) -> None:
        self.words, self.stems = numbering(), numbering()
        self.stem_ids, self.word_ids = Runs(), Runs()
        self.terms, self.stem_of = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)

    def _encode(self, stems: list[str]) -> None:
        """Keep the ids of new stems; those of letters only skip the search for tokens' borders or share it."""
        latin = [bool(LATIN.fullmatch(s)) for s in stems]
        order = [k for k, whole in enumerate(latin) if whole]
        ids, sizes = map(list, zip(model_ids(self.tokenizer, [stems[k].lower() for k in order]))) if order else ([], [])
        others = [k for k, whole in enumerate(latin) if not whole]
        rest, plain = ([k for k in others if stems[k].isalpha() == whole] for whole in (False, True))
        for a in range(0, len(plain), 256):
            block = plain[a:a + 256]
            joined = np.array(self.tokenizer.encode(" ".join([stems[k] for k in block]), add_special_tokens=False).ids, dtype="<u4")
            ends = np.flatnonzero(self.last[joined]) + 1
            if len(ends) == len(block):
                order += block
                ids.append(joined)
                sizes.append(np.diff(ends, prepend=0))
            else:
                rest += block
        order += rest
        alone = [e.ids for e in self.tokenizer.encode_batch_fast([stems[k] for k in rest], add_special_tokens=False)]
        ids.append(np.array(list(chain.from_iterable(alone)), dtype="<u4"))
        sizes.append(np.fromiter(map(len, alone), dtype=np.int64, count=len(alone)))
        self.stem_ids.add(np.concatenate(ids), np.concatenate(sizes), np.array(order, dtype=np.int64))

    def _learn(self, words: list[bytes]) -> None:
        known = len(self.stems)
        self.stems[b""]
        parts = []
        for word in words:
            stem = word.rstrip(MARKS)
            if not stem[-1:].isalnum() or b"<|" in word:  # the marks belong to a longer token, or it may be a special one
                stem = word
            parts += (self.stems[stem if b"<|" in word else stem.lower()], self.stems[word[len(stem):]])
        new = newest(self.stems, len(self.stems) - known)
        self._encode([s.decode("utf-8", "replace") for s in new])
        self.terms = np.append(self.terms, np.fromiter(map(xxh64_intdigest, new), dtype=np.uint64, count=len(new)))
        parts = np.array(parts, dtype=np.int64)
        self.word_ids.add(self.stem_ids.take(parts), self.stem_ids.sizes[parts].reshape(-1, 2).sum(axis=1))
        self.stem_of = np.append(self.stem_of, parts[::2])

    def encode(self, texts: list[bytes]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of each text, and a number for the stem of each of its words."""
        if len(self.words) > REMEMBERED:
            self.forget()
        known = len(self.words)
        places, words, sizes = distinct_words([t.translate(SPACES if b"<|" in t else SMALL_LETTERS) for t in texts])
        numbers = np.fromiter(map(self.words.__getitem__, words), dtype=np.int64, count=len(words))[places]
        if len(self.words) > known:
            self._learn(newest(self.words, len(self.words) - known))
        ends = np.cumsum(sizes)
        ids_before = np.concatenate([[0], np.cumsum(self.word_ids.sizes[numbers])])
        return (np.split(self.word_ids.take(numbers), ids_before[ends[:-1]]),
                np.split(self.terms[self.stem_of[numbers]], ends[:-1]))


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    """The encoder of this worker, which keeps its words from task to task."""
    return WordIds(path)
