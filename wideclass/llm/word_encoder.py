"""Encode texts with a tokenizer that drops white space and marks the ends of words."""

from __future__ import annotations

import functools
import json
import os

import numpy as np

from wideclass.llm.periodic_runs import words_of
from wideclass.llm.pieces import Ids, WordMemory, as_list, chain, cut_ids, encode_groups, encode_marked, packed

JOINED_WORDS = 10_000
REMEMBERED_WORDS = 100_000  # with their marks, and again without
BYTE_LETTERS = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}


class WordEncoder:
    """Ids of texts by a ``tokenizers`` file that lower-cases and whose model has an end-of-word suffix."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        parts = json.loads(definition)
        suffix = parts["model"]["end_of_word_suffix"]
        # Lower-case letters need no more than a cut at every space before the model.
        letters = [{"type": "WhitespaceSplit"}, BYTE_LETTERS]
        parts |= {"normalizer": None, "added_tokens": [], "pre_tokenizer": {"type": "Sequence", "pretokenizers": letters}}
        self.letters = Tokenizer.from_str(json.dumps(parts))
        self.closes = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.closes[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(suffix)]] = True
        bare = WordMemory(self.encode_distinct, REMEMBERED_WORDS)
        self.memory = WordMemory(lambda words: encode_marked(words, self.encode_each, bare), REMEMBERED_WORDS)

    def encode_each(self, texts: list[str]) -> Ids:
        return packed(self.tokenizer.encode_batch_fast(texts, add_special_tokens=False))

    def encode_letters(self, words: list[str]) -> Ids:
        """Many words of Latin letters as one text; each ends with the first closing token."""
        groups = [words[low : low + JOINED_WORDS] for low in range(0, len(words), JOINED_WORDS)]
        ids, _ = packed(self.letters.encode_batch_fast([" ".join(group).lower() for group in groups]))
        ends = np.flatnonzero(self.closes[ids]) + 1
        if len(ends) != len(words):
            raise ValueError("this tokenizer does not close every word with a token of its own")
        return ids, np.diff(ends, prepend=0)

    def encode_distinct(self, words: list[str]) -> Ids:
        # Letters up to U+024F stay single letters when lower-cased, but for U+0130.
        plain = lambda word: word.isalpha() and max(word) < "ɐ" and "İ" not in word
        return encode_groups(words, plain, self.encode_letters, self.encode_each)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text, as the library gives them for the whole text."""
        words, lengths = words_of(texts)
        coded = words.dictionary_encode()
        ids, counts = self.memory(as_list(coded.dictionary))
        sequence = coded.indices.to_numpy()
        return cut_ids(chain((ids, counts), np.cumsum(counts) - counts, sequence, lengths))


@functools.lru_cache(maxsize=1)
def word_encoder_of(definition: str) -> WordEncoder:
    """One encoder per Python worker, without threads of its own beside Spark's tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(definition)
