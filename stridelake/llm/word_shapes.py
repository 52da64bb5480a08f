"""Tokenize texts into lines of words and extract word shape features.

Words are split on whitespace or delimiters and stripped of leading and trailing punctuation. A
word's shape maps each letter to its case and each digit to a single digit class. Features are
computed on code points, vectorized over the batch, and encoded as one integer each.
"""

import string
from functools import cached_property

import numpy as np

from stridelake.llm.shingles import mix64
from stridelake.llm.texts import lengths_to_offsets
from stridelake.session import register_pickle_by_value

register_pickle_by_value(__name__)

_LOWER, _UPPER, _DIGIT, _OTHER, _BLANK, _LINE_END = range(6)
_PUNCTUATION_CLASSES = {
    char: class_id for class_id, char in enumerate(string.punctuation, _LINE_END + 1)
}
_DELIMITERS = '",;<=>[]{|}'
_QUOTES = "“”„«»"
_POSITION_MULTIPLIERS = mix64(np.arange(32)).astype(np.uint32) | np.uint32(1)


def _classify_char(char: str) -> int:
    if char.isalnum():
        return _DIGIT if char.isdecimal() else _UPPER if char.isupper() else _LOWER
    if char.isspace():
        return _LINE_END if char == "\n" else _BLANK
    return _PUNCTUATION_CLASSES.get('"' if char in _QUOTES else char, _OTHER)


class Alphabet:
    """Character class and lowercase lookup tables. Code points above U+FFFF count as symbols."""

    @cached_property
    def classes(self) -> np.ndarray:
        return np.array(
            [_classify_char(chr(code_point)) for code_point in range(2**16)], np.uint8
        )

    @cached_property
    def lowered(self) -> np.ndarray:
        return np.array(
            [ord(chr(code_point).lower()[0]) for code_point in range(2**16)], np.uint32
        )


class Words:
    """Words in a batch of texts. ``starts`` and ``ends`` are code point offsets within a text."""

    def __init__(self, texts: list[str], alphabet: Alphabet):
        code_points = np.frombuffer(
            "\n".join(["", *texts, ""]).encode("utf-32-le"), np.uint32
        )
        classes = alphabet.classes.take(code_points, mode="clip")
        starts, ends = _find_word_boundaries(classes)
        text_starts = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
        self.owners = np.searchsorted(text_starts, starts, "right") - 1
        self.starts, self.ends = (
            starts - text_starts[self.owners],
            ends - text_starts[self.owners],
        )
        words_per_line = np.diff(
            np.searchsorted(starts, np.flatnonzero(classes == _LINE_END))
        )
        self.line_lengths = words_per_line[words_per_line > 0]

        lengths = ends - starts
        word_offsets = lengths_to_offsets(lengths)[:-1]
        in_word = np.zeros(len(code_points), bool)
        in_word[starts] = in_word[ends] = True
        in_word = np.logical_xor.accumulate(in_word)
        word_classes = classes[in_word]
        multipliers = _get_position_multipliers(lengths)
        is_run_start = word_classes != np.roll(word_classes, 1)
        is_run_start[word_offsets] = True
        runs = word_classes[is_run_start]
        run_counts = np.add.reduceat(is_run_start, word_offsets, dtype=np.int64)
        run_offsets = lengths_to_offsets(run_counts)[:-1]
        digit_counts = np.add.reduceat(
            word_classes == _DIGIT, word_offsets, dtype=np.int64
        )
        lowercase_chars = alphabet.lowered.take(code_points[in_word], mode="clip")
        word_hashes = _hash_segments(lowercase_chars, multipliers, word_offsets)
        is_repeat = word_hashes == np.roll(word_hashes, 1)
        is_repeat[lengths_to_offsets(self.line_lengths)[:-1]] = False
        self.attributes = {
            "word": word_hashes,
            "repeats": is_repeat.view(np.uint8),
            "full_shape": _hash_segments(word_classes, multipliers, word_offsets),
            "shape": _hash_segments(
                runs, _get_position_multipliers(run_counts), run_offsets
            ),
            "classes": np.bitwise_or.reduceat(np.int64(1) << runs, run_offsets),
            "size": 64 * np.minimum(lengths // 4, 10) + np.minimum(digit_counts, 20),
            "before": classes[starts - 1],
            "after": classes[ends],
        }


def _find_word_boundaries(classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return word start and end offsets. Words with no letter or digit keep their punctuation."""

    def find_runs(class_ids: list[int]) -> tuple[np.ndarray, np.ndarray]:
        lookup_table = bytes(class_id in class_ids for class_id in range(256))
        edges = (
            np.flatnonzero(
                np.diff(np.frombuffer(classes.tobytes().translate(lookup_table), bool))
            )
            + 1
        )
        return edges[::2], edges[1::2]

    inner_punctuation = [
        class_id
        for char, class_id in _PUNCTUATION_CLASSES.items()
        if char not in _DELIMITERS
    ]
    starts, ends = find_runs([_LOWER, _UPPER, _DIGIT, _OTHER, *inner_punctuation])
    core_starts, core_ends = find_runs(
        [_LOWER, _UPPER, _DIGIT, _PUNCTUATION_CLASSES["+"]]
    )
    start_idx = np.searchsorted(core_starts, starts)
    stop_idx = np.append(start_idx, len(core_starts))[1:]
    has_core = start_idx < stop_idx
    starts[has_core] = core_starts[start_idx[has_core]]
    ends[has_core] = core_ends[stop_idx[has_core] - 1]
    return starts, ends


def _get_position_multipliers(lengths: np.ndarray) -> np.ndarray:
    offsets = lengths_to_offsets(lengths).astype(np.int32)
    positions = np.arange(offsets[-1], dtype=np.int32) - np.repeat(
        offsets[:-1], lengths
    )
    return _POSITION_MULTIPLIERS.take(positions, mode="clip")


def _hash_segments(
    values: np.ndarray, multipliers: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    return np.add.reduceat((values + 1) * multipliers, offsets, dtype=np.uint32)
