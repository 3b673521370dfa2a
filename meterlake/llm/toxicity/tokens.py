"""The tokens that the tagger sees, runs of letters and digits, and their features."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from meterlake.llm.support.ragged import RaggedArray, coverage_mask
from meterlake.llm.support.texts import code_points, split_words

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"

# A word's features are its stems of these lengths, which reach its other forms, and the whole word with an end mark.
_STEM_LENGTHS = (3, 4, 5, 6, 7)
_END_MARK = "$"


def word_features(words: pa.Array) -> list[pa.Array]:
    """One array per feature template, null where a word is too short for it."""
    lengths = pc.utf8_length(words)
    stems = [
        pc.if_else(pc.less(lengths, n), None, pc.utf8_slice_codeunits(words, 0, n))
        for n in _STEM_LENGTHS
    ]
    return [*stems, pc.binary_join_element_wise(words, _END_MARK, "")]


def word_features_column(word: Column) -> Column:
    """The features of :func:`word_features` as an array column."""
    stems = [
        F.when(F.length(word) >= n, F.substring(word, 1, n)) for n in _STEM_LENGTHS
    ]
    return F.array_compact(F.array(*stems, F.concat(word, F.lit(_END_MARK))))


def lookup_feature_indices(words: pa.Array, known: pa.Array) -> np.ndarray:
    """Per template and word, the index of its feature in ``known``, or -1."""
    templates = word_features(words)
    return (
        pc.index_in(pa.concat_arrays(templates), known)
        .fill_null(-1)
        .to_numpy()
        .reshape(len(templates), len(words))
    )


@dataclass(frozen=True)
class Tokens:
    """Each text's lower-cased ``words``, as indices into ``vocabulary``.

    ``starts`` and ``ends`` count code points in all texts laid end to end, and ``origins`` is where each text begins.
    """

    vocabulary: pa.Array
    words: RaggedArray
    starts: np.ndarray
    ends: np.ndarray
    origins: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Tokenize whole texts."""
        characters = code_points(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
        )
        in_word = np.char.isalnum(characters.values.view("<U1"))
        starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
        spaced = (
            np.where(in_word, characters.values, np.uint32(ord(" ")))
            .tobytes()
            .decode("utf-32-le")
        )
        vocabulary, words = split_words(pa.array([spaced]))
        words = RaggedArray(words.values, np.searchsorted(starts, characters.offsets))
        return cls(pc.utf8_lower(vocabulary), words, starts, ends, characters.offsets)

    def spans(self, tagged: np.ndarray) -> pa.Array:
        """Per text, the half-open code point range of each run of tagged tokens."""
        firsts, lasts = self.words.holding(tagged).runs()
        origins = self.origins[firsts.owners()]
        bounds = [
            self.starts[firsts.values] - origins,
            self.ends[lasts.values] - origins,
        ]
        return firsts.to_lists(pa.StructArray.from_arrays(bounds, ["start", "end"]))

    def touched_by(self, spans: pa.Array) -> np.ndarray:
        """Which tokens overlap one of their text's ``spans``."""
        owners = np.repeat(
            np.arange(len(spans)), spans.value_lengths().fill_null(0).to_numpy()
        )
        low = self.origins[owners]
        high = self.origins[owners + 1]
        starts, ends = (
            np.clip(low + bound.fill_null(0).to_numpy(), low, high)
            for bound in spans.flatten().flatten()
        )
        firsts = np.searchsorted(self.ends, starts, "right")
        beyond = np.searchsorted(self.starts, ends)
        return coverage_mask(
            len(self.starts), firsts[starts < ends], beyond[starts < ends]
        )
