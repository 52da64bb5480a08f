"""Text batches stored as contiguous UTF-8 buffers for vectorized processing with NumPy."""

from copy import copy
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stridelake.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Word separators: space and the control characters from tab to carriage return.
WHITESPACE_BYTES = b" \t\n\v\f\r"
# The bytes that continue a UTF-8 character rather than start one.
UTF8_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segmented_sum(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values between consecutive offsets."""
    return np.diff(lengths_to_offsets(values)[offsets])


def binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from offsets and a data buffer."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def unpack_binary_array(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return an array's offsets and data buffer; the inverse of ``binary_array``."""
    array = array.cast(pa.large_binary())
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def to_bytes_list(array: pa.Array) -> list[bytes]:
    """Convert a binary array to a list of bytes, several times faster than ``to_pylist``."""
    return array.to_numpy(zero_copy_only=False).tolist()


def concat_segments(parts: pa.Array, bounds: np.ndarray) -> pa.Array:
    """Concatenate the parts between consecutive bounds into one binary value per segment."""
    offsets, data = unpack_binary_array(parts)
    return binary_array(offsets[bounds], data).cast(pa.binary())


class Texts:
    """A batch of non-null texts, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, array: pa.Array):
        self.array = array
        self.offsets, self.data = unpack_binary_array(array)

    def __len__(self) -> int:
        return len(self.array)

    def lowered(self) -> "Texts":
        """Return a copy with only the ASCII letters lowercased."""
        return Texts(binary_array(self.offsets, self.data.tobytes().lower()))

    def is_in(self, byte_set: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that are in ``byte_set``."""
        lookup_table = bytes(value in byte_set for value in range(256))
        return np.frombuffer(self.data.tobytes().translate(lookup_table), bool)

    def count(self, byte_set: bytes) -> np.ndarray:
        """Count the bytes of each text that are in ``byte_set``."""
        return np.diff(
            np.searchsorted(np.flatnonzero(self.is_in(byte_set)), self.offsets)
        )

    @cached_property
    def words(self) -> "Runs":
        return Runs(self, WHITESPACE_BYTES)

    def only(self, mask: np.ndarray) -> "Texts":
        """Filter the texts by a boolean mask, reusing the cached tokenization if there is one."""
        filtered = Texts(self.array.filter(pa.array(mask)))
        if "words" in vars(self):
            filtered.words = self.words.only(mask, self, filtered)
        return filtered


class Runs:
    """The non-empty spans between separator bytes, such as words or lines.

    Runs are indexed across the batch; text ``i`` contains runs ``bounds[i]:bounds[i + 1]``.
    """

    def __init__(self, texts: Texts, separators: bytes):
        self._data = texts.data
        self._inside = ~texts.is_in(separators)
        prev_in_run = np.append(False, self._inside)
        in_run = np.append(self._inside, False)
        is_edge = prev_in_run != in_run
        is_edge[texts.offsets] = True
        self.starts = np.flatnonzero(is_edge & in_run)
        self.ends = np.flatnonzero(is_edge & prev_in_run)
        self.bounds = np.searchsorted(self.starts, texts.offsets)
        self.per_text = np.diff(self.bounds)

    def only(self, mask: np.ndarray, texts: Texts, filtered: Texts) -> "Runs":
        """Return the runs of ``filtered``, the subset of ``texts`` selected by ``mask``."""
        runs = copy(self)
        run_mask = np.repeat(mask, self.per_text)
        runs.per_text = self.per_text[mask]
        shifts = np.repeat(
            filtered.offsets[:-1] - texts.offsets[:-1][mask], runs.per_text
        )
        runs.starts, runs.ends = (
            self.starts[run_mask] + shifts,
            self.ends[run_mask] + shifts,
        )
        runs.bounds = lengths_to_offsets(runs.per_text)
        runs._data, runs._inside = (
            filtered.data,
            self._inside[np.repeat(mask, np.diff(texts.offsets))],
        )
        vars(runs).pop("owners", None)
        if "_encoded" in vars(self):
            runs._encoded = pa.DictionaryArray.from_arrays(
                self.codes[run_mask], self.distinct
            )
        return runs

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each run."""
        return np.repeat(np.arange(len(self.per_text)), self.per_text)

    @property
    def distinct(self) -> pa.Array:
        """The dictionary of distinct run values for the batch."""
        return self._encoded.dictionary

    @property
    def codes(self) -> np.ndarray:
        """Each run's index into ``distinct``."""
        return self._encoded.indices.to_numpy()

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-run values by text, returning doubles."""
        return np.bincount(self.owners, values, len(self.per_text)).astype(float)

    def once_per_text(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the text indices and codes of the runs, deduplicated within each text."""
        pairs = np.sort(self.owners << 32 | self.codes)
        pairs = pairs[np.diff(pairs, prepend=-1) > 0]
        return pairs >> 32, pairs & 0xFFFFFFFF

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        runs = binary_array(
            lengths_to_offsets(self.ends - self.starts), self._data[self._inside]
        )
        return pc.dictionary_encode(runs)
