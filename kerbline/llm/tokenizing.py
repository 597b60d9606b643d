"""Tokenize batches of texts using a tokenizer file from the ``tokenizers`` library.

Most words in a corpus are repeats, and common tokenizers never merge across word boundaries. Texts are therefore
split into words, the library encodes only the words missing from this worker's cache, and vectorized operations
assemble the ids. The result is the same as encoding the whole text, at a fraction of the cost.
"""

from __future__ import annotations

import os
import string
from collections.abc import Iterable
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from kerbline.llm.batches import (
    WordBatch,
    lengths_to_offsets,
    strings_from_buffers,
    strings_to_buffers,
    expand_ranges,
)
from kerbline.llm.word_memory import WordCache

# Token ids are stored in binary columns as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")
REMEMBERED_BYTES = 160 * 1024 * 1024
WORDS_PER_CALL = 128
# Uncached words are joined with this rare separator and encoded together, which is cheaper than one call per word.
WORD_SEPARATOR = " ~"
# Words matching this pattern need no separator if the tokenizer marks the last token of a word.
PLAIN_WORD_PATTERN = r"^ \pL*[A-Za-z]$"
PROBE_TEXT = "It's a  probe,\nof the 12, Ways.\n\nAnd\t (été).,. an.end "


def _build_byte_mask(byte_values: Iterable[int]) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


IS_LETTER = _build_byte_mask(string.ascii_letters.encode())
IS_STOP = _build_byte_mask(b",.")
# Leading UTF-8 bytes that can never start a whitespace character.
WORD_START_MASK = _build_byte_mask(set(range(0x21, 256)) - {0xC2, 0xE1, 0xE2, 0xE3})


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder`` (default ``$TOKENIZER_DIR``). It must exist on every executor."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """A tokenizer with a size-limited word cache.

    It adds no special tokens, truncation or padding. A literal special token in the text is encoded as that token's id.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.remembered, self.ends_word = WordCache(REMEMBERED_BYTES), self._word_ends()
        (separator_ids,) = self._ids([WORD_SEPARATOR])
        self.divider = separator_ids[0] if len(separator_ids) == 1 else None
        # Fall back to encoding whole texts if splitting the probe into words changes its ids.
        probe = PROBE_TEXT + " ".join(
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        )
        if not np.array_equal(self.encode(pa.array([probe]))[0], *self._ids([probe])):
            self.divider = None
            self.remembered = WordCache(REMEMBERED_BYTES)

    @property
    def remembered_bytes(self) -> int:
        """The memory used by the word cache, in bytes."""
        return self.remembered.used_bytes

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data, text_offsets = strings_to_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.divider is not None:
            is_boundary[_find_word_boundaries(data)] = True
            # A text's trailing space does not belong to the first word of the next text.
            is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = WordBatch(
            strings_from_buffers(data, boundaries),
            np.searchsorted(boundaries, text_offsets),
        )
        word_indices, vocabulary = words.numbered()

        encoded, offsets = strings_to_buffers(
            self._look_up(vocabulary.cast(pa.large_binary()))
        )
        offsets = offsets // TOKEN_ID_DTYPE.itemsize
        lengths = np.diff(offsets)[word_indices]
        return (
            encoded.view(TOKEN_ID_DTYPE)[expand_ranges(offsets[word_indices], lengths)],
            lengths_to_offsets(lengths)[words.bounds],
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        encoded = self.remembered.get(words)
        if not encoded.null_count:
            return encoded
        cache_misses = words.filter(encoded.is_null())
        new_encodings = self._learn(cache_misses)
        self.remembered.add(cache_misses, new_encodings)
        return pc.replace_with_mask(encoded, encoded.is_null(), new_encodings)

    def _learn(self, words: pa.Array) -> pa.Array:
        """Tokenize each word using the cheapest strategy that preserves word boundaries."""
        strings = words.cast(pa.large_string())
        texts = strings.to_numpy(zero_copy_only=False)
        encodings = np.empty(len(words), object)
        is_pending = np.ones(len(words), bool)
        strategies = [(True, self._one_by_one)]
        if self.divider is not None:
            data, offsets = strings_to_buffers(words)
            first, second = np.pad(data, (0, 2))[offsets[:-1] + [[0], [1]]]
            strategies.append(
                (
                    (np.diff(offsets) > 1)
                    & (first == ord(" "))
                    & WORD_START_MASK[second],
                    self._between_dividers,
                )
            )
            if self.ends_word is not None:
                is_plain = pc.match_substring_regex(
                    strings, PLAIN_WORD_PATTERN
                ).to_numpy(zero_copy_only=False)
                strategies.append((is_plain, self._by_word_ends))
        for is_eligible, encode in reversed(strategies):
            indices = np.flatnonzero(is_eligible & is_pending)
            for start in range(0, len(indices), WORDS_PER_CALL):
                batch = indices[start : start + WORDS_PER_CALL]
                if len(encoded := encode(texts[batch].tolist())) == len(batch):
                    encodings[batch], is_pending[batch] = (
                        np.array(encoded, object),
                        False,
                    )
        return pa.array(encodings, pa.large_binary())

    def _by_word_ends(self, words: list[str]) -> list[bytes]:
        (ids,) = self._ids(["".join(words)])
        ends = TOKEN_ID_DTYPE.itemsize * (np.flatnonzero(self.ends_word[ids]) + 1)
        raw = ids.tobytes()
        return [raw[start:end] for start, end in pairwise([0, *ends.tolist()])]

    def _between_dividers(self, words: list[str]) -> list[bytes]:
        (ids,) = self._ids([WORD_SEPARATOR.join(words)])
        separator_offsets = TOKEN_ID_DTYPE.itemsize * np.flatnonzero(
            ids == self.divider
        )
        raw = ids.tobytes()
        spans = zip(
            [0, *(separator_offsets + TOKEN_ID_DTYPE.itemsize).tolist()],
            [*separator_offsets.tolist(), len(raw)],
        )
        return [raw[start:end] for start, end in spans]

    def _one_by_one(self, words: list[str]) -> list[bytes]:
        return [ids.tobytes() for ids in self._ids(words)]

    def _word_ends(self) -> np.ndarray | None:
        """Return a mask of end-of-word token ids, or None unless the tokenizer marks word ends for every ASCII letter."""
        if not (suffix := getattr(self.tokenizer.model, "end_of_word_suffix", None)):
            return None
        vocabulary = self.tokenizer.get_vocab()
        ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True
        return (
            ends_word
            if all(
                ends_word[ids[-1:]].any()
                for ids in self._ids(list(string.ascii_letters))
            )
            else None
        )

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        encodings = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(encoding.ids, TOKEN_ID_DTYPE) for encoding in encodings]


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Find splits before a word's space, between a letter and a comma or period, and after a single newline between words."""
    positions = np.flatnonzero(data[1:-1] <= ord(".")) + 1
    before = data[positions - 1]
    current = data[positions]
    after = data[positions + 1]
    is_boundary = ((current == ord(" ")) & WORD_START_MASK.take(after)) | (
        IS_LETTER.take(before) & IS_STOP.take(current)
    )
    newlines = positions[current == ord("\n")]
    is_between_words = (IS_LETTER | IS_STOP)[data[newlines - 1]] & IS_LETTER[
        data[newlines + 1]
    ]
    return np.concatenate([positions[is_boundary], newlines[is_between_words] + 1])


@lru_cache(maxsize=1)
def text_encoder(path: str) -> TextEncoder:
    """Return the cached encoder shared by this worker's tasks. It uses one thread, as Spark gives a task one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(path)


def encode_documents(path: str, texts: pa.Array, end_id: int) -> list[np.ndarray]:
    """Return the token ids of each text with ``end_id`` appended."""
    ids, offsets = text_encoder(path).encode(texts)
    terminated_ids = np.insert(ids, offsets[1:], end_id)
    return [
        terminated_ids[start:end]
        for start, end in pairwise((offsets + np.arange(len(offsets))).tolist())
    ]
