"""Encode batches of texts as token ids, using a tokenizer in the JSON format of the ``tokenizers`` library."""

from array import array
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from meterlake.llm.support.documents import WHITESPACE
from meterlake.llm.support.ragged import RaggedArray
from meterlake.llm.support.texts import split_words

_WORD_CACHE_SIZE = 1_000_000
_STRINGS_PER_CALL = 16
_ID_LIST_TYPE = pa.list_(pa.uint32())


class TextEncoder:
    """Batch encoder equivalent to ``tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    If the tokenizer drops whitespace and never merges across it, each distinct word is encoded only once.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], _ID_LIST_TYPE)
        self.by_word = self._ignores_white_space()

    def _ignores_white_space(self) -> bool:
        words = ["It's", "of", "the", "1", "2", ".", "."]
        expected_ids = self._encoded(pa.array(words)).flatten().to_pylist()
        separators = [*WHITESPACE, WHITESPACE]
        joined_ids = self._encoded(
            pa.array([sep + sep.join(words) + sep for sep in separators])
        )
        return all(ids == expected_ids for ids in joined_ids.to_pylist())

    def _encoded(self, strings: pa.Array) -> pa.Array:
        id_arrays = [pa.array([], _ID_LIST_TYPE)]
        for batch in batched(strings.to_numpy(zero_copy_only=False), _STRINGS_PER_CALL):
            encodings = self._tokenizer.encode_batch_fast(
                list(batch), add_special_tokens=False
            )
            id_arrays.append(
                pa.array([encoding.ids for encoding in encodings], _ID_LIST_TYPE)
            )
        return pa.concat_arrays(id_arrays)

    def _encoded_words(self, words: pa.Array) -> pa.Array:
        """Encode words faster than :meth:`_encoded` by joining several into one text and splitting the ids by offset."""
        ids = array("I")
        token_starts = array("q")
        token_counts = []
        for text in map(
            " ".join, batched(words.to_numpy(zero_copy_only=False), _STRINGS_PER_CALL)
        ):
            encoding = self._tokenizer.encode(text, add_special_tokens=False)
            ids.fromlist(encoding.ids)
            token_starts.fromlist([start for start, _ in encoding.offsets])
            token_counts.append(len(encoding))
        word_starts = np.append(0, np.cumsum(pc.utf8_length(words).to_numpy() + 1))
        global_token_starts = np.asarray(token_starts) + np.repeat(
            word_starts[:-1:_STRINGS_PER_CALL], token_counts
        )
        word_indices = np.searchsorted(word_starts, global_token_starts, "right") - 1
        return RaggedArray.of_lengths(
            np.asarray(ids), np.bincount(word_indices, minlength=len(words))
        ).to_lists()

    def _ids_of_words(self, words: pa.Array) -> pa.Array:
        # Build the lookup table from this batch's words rather than from the much larger cache.
        batch_indices = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[batch_indices.drop_null()] = np.flatnonzero(
            batch_indices.is_valid()
        )
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        word_ids = pa.concat_arrays(
            [self._word_ids, self._encoded_words(uncached_words)]
        )
        if len(self._words) < _WORD_CACHE_SIZE:
            self._words, self._word_ids = (
                pa.concat_arrays([self._words, uncached_words]),
                word_ids,
            )
        return word_ids.take(cache_indices)

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return one row of token ids per text."""
        if not self.by_word:
            return RaggedArray.of_lists(self._encoded(texts))
        vocabulary, words = split_words(texts)
        ids = self._ids_of_words(vocabulary.cast(pa.string())).take(words.values)
        return RaggedArray(
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[words.offsets].astype(np.int64),
        )
