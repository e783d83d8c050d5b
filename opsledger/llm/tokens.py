"""Token ids of whole texts with a vocabulary file of the ``tokenizers`` library.

Byte-pair merges never cross a space between words, so each distinct word of many
texts is looked up once, in a bounded memory, and only unseen words are encoded.
The ids are those that encoding the whole text gives.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Kept by each Python worker over all its tasks, in about 200 bytes a word.
REMEMBERED_WORDS = 400_000
LONGEST_REMEMBERED = 40

# Texts to pass at once: more share more words, and take more memory.
ROWS_AT_ONCE = 2000

# Unseen words that are encoded together.
JOINED_WORDS = 256

# Vocabularies split between a letter and a sign after it, so a word is cut there and its letters are
# shared with the same word without the sign. A NUL marks a part that no space precedes. Other letters
# are left out, as some turn into a letter and a mark when they are normalized.
_CUT, _CUT_MARK = r"([A-Za-zÀ-ÖØ-öø-ÿА-Яа-я])([!-&(-/:-@\[-`{-~])", "\\1 \0\\2"

# A space next to other white space belongs to a longer run; such texts are encoded whole.
_OTHER_SPACE = "\t\n\v\f\r \x85\xa0                　"


def _laid(ids: np.ndarray, bounds: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs of ``ids`` at ``places``, end to end, and the new runs' bounds."""
    lengths = np.diff(bounds)[places]
    ends = np.concatenate(([0], np.cumsum(lengths)))
    return ids[np.arange(ends[-1]) + np.repeat(bounds[places] - ends[:-1], lengths)], ends


class TokenIds:
    """Encode texts to little-endian unsigned 32-bit ids, without special tokens.

    ``vocabulary`` is the content of a tokenizer file.
    """

    def __init__(self, vocabulary: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary)
        content = json.loads(vocabulary)
        # A text that spells a special token is split there first, so it is encoded whole.
        special = [re.escape(token["content"]) for token in content["added_tokens"]]
        self._whole = "|".join([f"[{_OTHER_SPACE}] ", r"\x00", *special])
        # Ids that end a word, in vocabularies that mark ends, or else those that begin one after a space.
        self._suffix = content["model"].get("end_of_word_suffix")
        self._marked = np.zeros(self._tokenizer.get_vocab_size(), bool)
        for token, number in content["model"]["vocab"].items():
            self._marked[number] = token.endswith(self._suffix) if self._suffix else token.startswith("Ġ")
        self._known: dict[str, bytes] = {}

    def encode_whole(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, encoded in one piece."""
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(one.ids, "<u4").tobytes() for one in found]

    def _encode_joined(self, words: list[str]) -> Iterator[bytes]:
        """The ids of words of letters, each after a space: encoded together and cut at the marked ids."""
        for first in range(0, len(words), JOINED_WORDS):
            group = words[first : first + JOINED_WORDS]
            (ids,) = self.encode_whole([" " + " ".join(group)])
            marks = np.flatnonzero(self._marked[np.frombuffer(ids, "<u4")])
            if len(marks) != len(group):
                # Some letter becomes several signs when it is normalized.
                yield from self.encode_whole([" " + word for word in group])
                continue
            cuts = [0, *(4 * marks + 4).tolist()] if self._suffix else [*(4 * marks).tolist(), len(ids)]
            yield from (ids[start:end] for start, end in zip(cuts, cuts[1:]))

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word after a space, or without one if a NUL stands before it."""
        known = self._known
        found = list(map(known.get, words))
        unseen = [word for word, ids in zip(words, found) if ids is None]
        letters = [word for word in unseen if word.isalpha()]
        new = dict(zip(letters, self._encode_joined(letters)))
        others = [word for word in unseen if word not in new]
        new.update(zip(others, self.encode_whole([word[1:] if word[:1] == "\0" else " " + word for word in others])))
        if len(known) < REMEMBERED_WORDS:
            known.update((word, ids) for word, ids in new.items() if len(word) <= LONGEST_REMEMBERED)
        return [new[word] if ids is None else ids for word, ids in zip(words, found)]

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text as bytes; NULL counts as empty."""
        texts = pc.fill_null(pa.array(texts, pa.large_string()), "")
        whole = pc.match_substring_regex(texts, self._whole)
        apart = iter(self.encode_whole(texts.filter(whole).to_pylist()))
        nul, empty = pa.scalar("\0", pa.large_string()), pa.scalar("", pa.large_string())
        split = pc.split_pattern(pc.binary_join_element_wise(nul, pc.if_else(whole, empty, texts), empty), " ")
        words = split.flatten().dictionary_encode()
        cut = pc.split_pattern(pc.replace_substring_regex(words.dictionary, _CUT, _CUT_MARK), " ")
        parts = cut.flatten().dictionary_encode()
        ids = self._encode_words(parts.dictionary.to_pylist())

        # Lay the parts' ids end to end for each distinct word, and the words' ids for the texts.
        ends = np.cumsum([0, *map(len, ids)]) // 4
        laid, ends = _laid(np.frombuffer(b"".join(ids), "<u4"), ends, parts.indices.to_numpy())
        laid, ends = _laid(laid, ends[cut.offsets.to_numpy()], words.indices.to_numpy())
        laid, bounds = laid.tobytes(), (4 * ends[split.offsets.to_numpy()]).tolist()
        for start, end, alone in zip(bounds, bounds[1:], whole.to_pylist()):
            yield next(apart) if alone else laid[start:end]


@lru_cache(maxsize=1)
def shared_encoder(vocabulary: str) -> TokenIds:
    """One encoder for all tasks that a Python worker runs, so that known words stay known."""
    return TokenIds(vocabulary)
