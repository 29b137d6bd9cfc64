"""Encode documents as token IDs using a ``tokenizers`` vocabulary file."""

import os
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

ID_TYPE = np.dtype("<u4")

# Words are deduplicated and looked up per chunk, so larger chunks benefit more from repeated words.
ENCODING_CHUNK_BYTES = 4 * 2**20

_REMEMBERED_WORDS = 400_000
_WORDS_PER_CALL = 256
_SEPARATOR = "\x01"
_PROBE_TEXT = " It's  a probe:\tone,\n\ntwo 34 5 .\r\n\x0b\x0cof the end "


@dataclass(frozen=True)
class Vocabulary:
    """The path of a tokenizer file accessible to all executors, and the end-of-document token ID."""

    path: str
    end_id: int = 1

    @classmethod
    def named(
        cls, file_name: str = "word_bpe_49k.json", folder: str | None = None
    ) -> "Vocabulary":
        """Resolve ``file_name`` in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
        return cls(os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name))


class Encoder:
    """Encodes texts as little-endian uint32 token IDs.

    If the tokenizer discards whitespace and never merges across it, words can be tokenized independently. Each
    distinct word is then encoded once and the most frequent are cached, which is several times faster than
    tokenizing the full text.
    """

    def __init__(self, vocabulary: Vocabulary):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(vocabulary.path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end = np.array(vocabulary.end_id, ID_TYPE).tobytes()
        self._separator = self._ids(_SEPARATOR)
        self._by_word = self._ids(_PROBE_TEXT).tobytes() == b"".join(
            map(self._ids, _PROBE_TEXT.split())
        )
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.binary())
        self._uses = np.zeros(0, int)
        self.largest_id = max(vocabulary.end_id, *self._tokenizer.get_vocab().values())

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            ID_TYPE,
        )

    def _ids_of_words(self, words: Sequence[str]) -> list[bytes]:
        """Encode separator-joined words in one call, falling back to per-word calls if boundaries are ambiguous."""
        ids = self._ids(f" {_SEPARATOR} ".join(words))
        separator_indices = (
            np.flatnonzero(ids == self._separator)
            if len(self._separator) == 1
            else None
        )
        if separator_indices is None or len(separator_indices) != len(words) - 1:
            return [self._ids(word).tobytes() for word in words]
        buffer = ids.tobytes()
        item_size = ID_TYPE.itemsize
        offsets = [-item_size, *(separator_indices * item_size).tolist(), len(buffer)]
        return [
            buffer[offset + item_size : end]
            for offset, end in zip(offsets, offsets[1:])
        ]

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        """Return the token IDs of each UTF-8 text with the end-of-document token appended."""
        if not self._by_word:
            return [self._ids(text.decode()).tobytes() + self._end for text in texts]
        word_lists = pc.ascii_split_whitespace(pa.array(texts, pa.string()))
        n_cached = len(self._words)
        # Dictionary codes are assigned in order of appearance, so cached words keep theirs and new words follow.
        encoded = pa.concat_arrays([self._words, word_lists.values]).dictionary_encode()
        codes = encoded.indices[n_cached:]
        misses = batched(encoded.dictionary[n_cached:].to_pylist(), _WORDS_PER_CALL)
        word_ids = pa.concat_arrays(
            [
                self._word_ids,
                *(pa.array(self._ids_of_words(b), pa.binary()) for b in misses),
            ]
        )

        counts = np.bincount(codes.to_numpy(), minlength=len(word_ids))
        counts[:n_cached] += self._uses
        top_k = np.sort(np.argsort(-counts)[:_REMEMBERED_WORDS])
        self._words, self._word_ids, self._uses = (
            encoded.dictionary.take(top_k),
            word_ids.take(top_k),
            counts[top_k],
        )

        ids_per_text = pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, word_ids.take(codes)), b""
        )
        return [ids + self._end for ids in ids_per_text.to_pylist()]


@lru_cache(maxsize=1)
def encoder_for(vocabulary: Vocabulary) -> Encoder:
    """Return a cached encoder shared by all tasks in this worker process."""
    return Encoder(vocabulary)
