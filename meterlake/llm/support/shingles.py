"""Task-local computation of shingle sets, LSH band keys and exact Jaccard similarity."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from meterlake.llm.support.ragged import RaggedArray, concat_ranges
from meterlake.llm.support.texts import all_window_hashes, splitmix64_finalize

# Up to this many candidate sets, comparing them individually is faster than gathering them into one array.
_SMALL_SET_COUNT = 8


def _factorize(values: np.ndarray) -> tuple[np.ndarray, int]:
    """Dictionary-encode the values, returning their integer codes and the number of distinct values."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), len(encoded.dictionary)


def _dense_rank(
    values: np.ndarray, labels: np.ndarray, label_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return zero-based dense ranks and labels, sorted by value. A value and its label must together fit in 63 bits."""
    packed = values << label_bits
    packed |= labels
    packed.sort()
    labels = packed & (2**label_bits - 1)
    packed >>= label_bits
    np.cumsum(packed[1:] != packed[:-1], out=packed[1:])
    packed[:1] = 0
    return packed, labels


def _factorize_by_sorting(
    values: np.ndarray, upper_bound: int
) -> tuple[np.ndarray, int]:
    """Like :func:`_factorize`, for mostly distinct values below ``upper_bound``, where sorting outperforms hashing."""
    position_bits = len(values).bit_length()
    if upper_bound << position_bits > 2**63:
        return _factorize(values)
    codes = np.arange(len(values))
    ranks, positions = _dense_rank(values, codes, position_bits)
    codes[positions] = ranks
    return codes, int(ranks[-1]) + 1


@dataclass(frozen=True)
class Shingling:
    """Splits texts into shingles of ``width`` tokens. A shorter text yields one shingle, or none if it has no tokens.

    ``units`` tokenises each text into positive 64-bit codes for its words or characters.
    """

    units: Callable[[pa.Array], RaggedArray]
    width: int

    def _windows(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return all tokens (short texts zero-padded), a mask of shingle starts, and the shingle count per text."""
        tokens = self.units(texts)
        padding = np.maximum(self.width - tokens.lengths, 0) * (tokens.lengths > 0)
        if padding.any():
            padded = np.insert(tokens.values, np.repeat(tokens.offsets[1:], padding), 0)
            tokens = RaggedArray.of_lengths(padded, tokens.lengths + padding)
        counts = np.maximum(tokens.lengths - self.width + 1, 0)
        is_shingle = np.ones(len(tokens.values), bool)
        is_shingle[concat_ranges(tokens.starts + counts, tokens.lengths - counts)] = (
            False
        )
        return tokens.values, is_shingle[: len(is_shingle) - self.width + 1], counts

    def hashes(self, texts: pa.Array) -> RaggedArray:
        """Return a 64-bit hash of each shingle in each text, including duplicates."""
        tokens, is_shingle, counts = self._windows(texts)
        return RaggedArray.of_lengths(
            all_window_hashes(tokens, self.width)[is_shingle], counts
        )

    def distinct_hashes(self, texts: pa.Array) -> RaggedArray:
        """Return :meth:`hashes` deduplicated within each text."""
        hashes = self.hashes(texts)
        for row in range(len(hashes)):
            hashes[row].sort()
        is_first = np.concatenate(
            [[True], hashes.values[1:] != hashes.values[:-1], [True]]
        )
        is_first[hashes.starts] = True
        return hashes.where(is_first[: len(hashes.values)])

    def sets(self, texts: pa.Array) -> RaggedArray:
        """Return each text's distinct shingles as collision-free ids. Ids are comparable only within this call."""
        tokens, is_shingle, counts = self._windows(texts)
        tokens, vocab_size = _factorize(tokens)
        shingles = tokens[: len(is_shingle)].copy()
        upper_bound = vocab_size
        position_bits = len(shingles).bit_length()
        row_bits = len(counts).bit_length()
        for offset in range(1, self.width):
            may_overflow = (
                upper_bound * vocab_size ** (self.width - offset) << row_bits > 2**63
            )
            if may_overflow and upper_bound * vocab_size << position_bits > 2**63:
                shingles, upper_bound = _factorize_by_sorting(shingles, upper_bound)
            shingles *= vocab_size
            shingles += tokens[offset : offset + len(shingles)]
            upper_bound *= vocab_size
        if upper_bound << row_bits > 2**63:
            shingles, upper_bound = _factorize(shingles)
        shingle_ids, packed = _dense_rank(
            shingles[is_shingle], np.repeat(np.arange(len(counts)), counts), row_bits
        )
        packed <<= position_bits
        packed |= shingle_ids
        packed.sort()
        is_first = np.ones(len(packed), bool)
        is_first[1:] = packed[1:] != packed[:-1]
        packed = packed[is_first]
        return RaggedArray(
            packed & (2**position_bits - 1),
            np.searchsorted(packed, np.arange(len(counts) + 1) << position_bits),
        )


@dataclass(frozen=True)
class Similarity:
    """The similarity threshold and MinHash LSH settings used to find matching texts.

    ``signatures`` returns the requested number of MinHash values for each text's shingles. The number of bands,
    each of ``band_rows`` values, is chosen so that a pair exactly at ``threshold`` has a false negative
    probability of at most ``miss``. That probability falls steeply for more similar pairs.
    """

    shingling: Shingling
    signatures: Callable[[Shingling, pa.Array, int], np.ndarray]
    threshold: float
    band_rows: int
    miss: float

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 < self.miss < 1
            and min(self.band_rows, self.shingling.width) >= 1
        ):
            raise ValueError(
                "threshold and miss must lie between 0 and 1, and widths must be positive"
            )

    @property
    def bands(self) -> int:
        """The number of LSH bands. Each text is assigned to one bucket per band."""
        band_miss_prob = 1 - self.threshold**self.band_rows
        return (
            math.ceil(math.log(self.miss) / math.log(band_miss_prob))
            if band_miss_prob
            else 1
        )

    @property
    def ratio(self) -> Fraction:
        """The threshold as an exact fraction, so that floating-point error does not exclude pairs at the threshold."""
        return Fraction(self.threshold).limit_denominator(10**6)

    def band_keys(self, texts: pa.Array) -> np.ndarray:
        """Return one row of LSH bucket keys per text."""
        signatures = self.signatures(self.shingling, texts, self.bands * self.band_rows)
        keys = np.arange(1, self.bands + 1, dtype=np.uint64)
        for values in np.split(signatures, self.band_rows, axis=1):
            keys = splitmix64_finalize(keys) + values
        return splitmix64_finalize(keys)


class SetLinker:
    """Links rows of :meth:`Shingling.sets` whose exact Jaccard similarity meets the threshold."""

    def __init__(self, sets: RaggedArray, threshold: Fraction) -> None:
        self._sets, self._sizes = sets, sets.lengths
        self._numerator, self._denominator = threshold.as_integer_ratio()
        self._marks = np.zeros(sets.values.max(initial=0) + 1, bool)

    def _similar(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        probe_set = self._sets[probe]
        self._marks[probe_set] = True
        if len(candidates) <= _SMALL_SET_COUNT:
            overlap = np.array(
                [
                    np.count_nonzero(self._marks.take(self._sets[row]))
                    for row in candidates.tolist()
                ]
            )
        else:
            candidate_sets = self._sets.take(candidates)
            overlap = np.add.reduceat(
                self._marks[candidate_sets.values],
                candidate_sets.starts,
                dtype=np.int64,
            )
        self._marks[probe_set] = False
        return (
            overlap * self._denominator
            >= (self._sizes[probe] + self._sizes[candidates] - overlap)
            * self._numerator
        )

    def spanning_links(
        self, members: np.ndarray, num_probes: int, components: np.ndarray
    ) -> list[tuple[int, int]]:
        """Return a spanning forest of the matches between the first ``num_probes`` members and all members.

        Members with the same label in ``components`` are already connected and are not compared, so a cluster of
        near-duplicates needs only one comparison per member.
        """
        links, components = [], components.copy()
        for probe_idx in range(min(num_probes, len(members) - 1)):
            candidates = (
                probe_idx
                + 1
                + np.flatnonzero(components[probe_idx + 1 :] != components[probe_idx])
            )
            if not len(candidates):
                break
            for match_idx in candidates[
                self._similar(members[probe_idx], members[candidates])
            ]:
                if components[match_idx] != components[probe_idx]:
                    components[components == components[match_idx]] = components[
                        probe_idx
                    ]
                    links.append((members[match_idx], members[probe_idx]))
        return links
