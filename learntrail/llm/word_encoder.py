"""Word-by-word text encoding with a cache, so that each distinct word is tokenized only once.

The token ids match those of encoding the whole text as long as no token spans a word and the following space. This
holds for byte-level vocabularies and for SentencePiece models that split on whitespace.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from learntrail.llm.tasks import (
    unflatten_bytes,
    flatten_bytes,
    lengths_to_offsets,
    to_python_list,
)

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
WORD_CACHE_SIZE = 340_000
_TEXTS_PER_CALL = 4096
_ID_BYTES = 4


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file on the submitting machine. The directory defaults to ``$TOKENIZER_DIR``."""
    directory = tokenizer_dir or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise ValueError(
            f"pass tokenizer_dir or set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}"
        )
    return os.path.join(directory, name)


def set_tokenizer_threads(threads: int) -> None:
    """Set the size of the thread pool that the tokenizers library uses for batch encoding in this process."""
    os.environ["TOKENIZERS_PARALLELISM"] = str(threads > 1).lower()
    os.environ["RAYON_NUM_THREADS"] = str(threads)


def encode_texts(
    tokenizer: Tokenizer, texts: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all texts and the ``len(texts) + 1`` offsets into them."""
    encoded = [
        encoding.ids
        for start in range(0, len(texts), _TEXTS_PER_CALL)
        for encoding in tokenizer.encode_batch_fast(
            texts[start : start + _TEXTS_PER_CALL], add_special_tokens=False
        )
    ]
    offsets = lengths_to_offsets(np.fromiter(map(len, encoded), np.int64, len(encoded)))
    return np.fromiter(chain.from_iterable(encoded), np.int32, offsets[-1]), offsets


def spaces_after_words(data: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces in UTF-8 bytes whose preceding character cannot be whitespace or a space marker.

    All non-ASCII whitespace characters and space markers have the lead byte C2 or E1 to E3.
    """
    is_boundary = data == ord(" ")
    is_boundary[1:] &= data[:-1] > ord(" ")
    is_boundary[2:] &= data[:-2] != 0xC2
    is_boundary[3:] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    return is_boundary


def no_cuts(data: np.ndarray) -> np.ndarray:
    return np.zeros(len(data), bool)


class WordEncoder:
    """Splits texts at the boundaries from ``find_cuts`` and caches the token ids of up to ``capacity`` short words.

    When the cache is full, the newer half is evicted, since the words seen first tend to be the most frequent.
    """

    LONGEST_REMEMBERED = 32

    def __init__(
        self,
        encode_words: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
        find_cuts: Callable[[np.ndarray], np.ndarray],
        capacity: int = WORD_CACHE_SIZE,
    ):
        self.encode_words = encode_words
        self.find_cuts = find_cuts
        self.capacity = capacity
        self.known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        data, text_offsets = flatten_bytes(texts)
        is_boundary = np.append(self.find_cuts(data), True)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = unflatten_bytes(data, word_offsets, pa.string()).dictionary_encode()
        ids, id_offsets = flatten_bytes(
            self._packed_ids(to_python_list(words.dictionary)).take(words.indices)
        )
        return (
            ids.view(np.int32),
            np.diff(id_offsets[np.searchsorted(word_offsets, text_offsets)])
            // _ID_BYTES,
        )

    def _packed_ids(self, words: list[str]) -> pa.Array:
        packed = list(map(self.known.get, words))
        miss_indices = [index for index, ids in enumerate(packed) if ids is None]
        uncached_words = [words[index] for index in miss_indices]
        ids, offsets = self.encode_words(uncached_words)
        if len(self.known) + len(uncached_words) > self.capacity:
            self.known = dict(islice(self.known.items(), self.capacity // 2))
        buffer = ids.tobytes()
        byte_offsets = (offsets * _ID_BYTES).tolist()
        for index, word, start, stop in zip(
            miss_indices, uncached_words, byte_offsets, byte_offsets[1:]
        ):
            packed[index] = buffer[start:stop]
            if len(word) <= self.LONGEST_REMEMBERED:
                self.known[word] = packed[index]
        return pa.array(packed, pa.large_binary())
