"""Byte-level BPE tokenizer that uses backtracking instead of applying merges iteratively.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the
encoding of that pair's bytes (Berglund and van der Merwe, 2023). The encoder therefore takes the
longest matching token and backtracks to shorter ones when adjacent tokens are incompatible. Failed
positions are memoized, which makes the running time linear in the length of the text.
"""

import base64
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession

from stridelake.llm.tasks import WordCache, broadcast_model, per_text, struct_array
from stridelake.llm.texts import Texts, concat_segments
from stridelake.llm.token_ids import ID_TYPE, encode_by_words
from stridelake.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Pre-tokenization pattern for byte-level vocabularies; each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_PAIR_CACHE_SIZE = 300_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file, where each line holds a Base64 token and its rank (also its token id)."""
    lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class BytePairCodec:
    """Encodes and decodes columns without a shuffle. Ids are packed as in ``token_ids``.

    There are no special tokens. Nulls are treated as empty in both directions, and rows are
    processed independently. Decoding returns bytes, since a slice of ids may end mid-character.
    """

    def __init__(self, spark: SparkSession, ranks: dict[bytes, int]):
        self._shared = broadcast_model(spark, Vocabulary(ranks))

    def encode(self, text: Column | str = "text") -> Column:
        vocab_bc = self._shared
        return per_text(text, lambda texts: vocab_bc.value.encode(texts), "binary")

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. An out-of-vocabulary id fails the job."""
        vocab_bc = self._shared
        return per_text(
            ids, lambda packed_ids: vocab_bc.value.decode(packed_ids), "binary"
        )

    def round_trip(self, text: Column | str = "text") -> Column:
        """Encode and decode in a single pass, returning a struct of ``ids`` and ``decoded``."""
        vocab_bc = self._shared

        def encode_and_decode(texts: Texts) -> pa.Array:
            ids = vocab_bc.value.encode(texts)
            return struct_array(
                {"ids": ids, "decoded": vocab_bc.value.decode(Texts(ids))}
            )

        return per_text(text, encode_and_decode, "ids binary, decoded binary")


class Vocabulary:
    """Lookup tables for a rank file. Tokens are held as Latin-1, as the automaton takes strings."""

    def __init__(self, ranks: dict[bytes, int]):
        if not all(bytes([value]) in ranks for value in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for every single byte"
            )
        tokens = {rank: token for token, rank in ranks.items()}
        self._size = max(tokens) + 1
        self._bytes = pa.array(
            [tokens.get(id_) for id_ in range(self._size)], pa.large_binary()
        )
        self._spellings = [
            tokens.get(id_, b"").decode("latin-1") for id_ in range(self._size)
        ]
        self._lengths = list(map(len, self._spellings))
        self._ids = {
            token_str: id_ for id_, token_str in enumerate(self._spellings) if token_str
        }
        self._halves = [None] * self._size
        reachable = {chr(value): self._ids[chr(value)] for value in range(256)}
        for token_str, id_ in self._ids.items():
            if merge_pair := self._last_merge(token_str, id_, reachable):
                self._halves[id_], reachable[token_str] = merge_pair, id_
        # Add tokens reversed, so that scanning a reversed piece yields their start positions.
        self._automaton = ahocorasick.Automaton()
        self._next_shorter = [None] * self._size
        for token_str, id_ in reachable.items():
            self._automaton.add_word(token_str[::-1], id_)
            prefixes = (token_str[:end] for end in range(len(token_str) - 1, 0, -1))
            self._next_shorter[id_] = next(
                (reachable[p] for p in prefixes if p in reachable), None
            )
        self._automaton.make_automaton()
        self._pattern = regex.compile(SPLIT_PATTERN)
        self._compatible, self._words = {}, WordCache()

    def encode(self, texts: Texts) -> pa.Array:
        return encode_by_words(
            texts, self._words, lambda words: map(self._encode_word, words)
        )

    def decode(self, packed_ids: Texts) -> pa.Array:
        tokens = self._bytes.take(np.frombuffer(packed_ids.data, ID_TYPE))
        if tokens.null_count or (packed_ids.offsets % ID_TYPE.itemsize).any():
            raise ValueError("these are not ids of this vocabulary")
        return concat_segments(tokens, packed_ids.offsets // ID_TYPE.itemsize)

    def _encode_word(self, word: bytes) -> list[int]:
        ids = []
        for piece in self._pattern.findall(word.decode("utf-8", "surrogateescape")):
            if not piece.isascii():
                piece = piece.encode("utf-8", "surrogateescape").decode("latin-1")
            ids += (
                [self._ids[piece]] if piece in self._ids else self._encode_piece(piece)
            )
        if len(self._compatible) > _PAIR_CACHE_SIZE:
            self._compatible.clear()
        return ids

    def _encode_piece(self, piece: str) -> list[int]:
        """Encode one piece by backtracking. Positions are reversed, so the last byte is at 0."""
        lengths = self._lengths
        next_shorter = self._next_shorter
        pair_cache = self._compatible
        longest_match = [None] * len(piece)
        for position, token in self._automaton.iter(piece[::-1]):
            if longest_match[position] is None:
                longest_match[position] = token
        tokens = []
        failed_positions = set()
        vocab_size = self._size
        position = len(piece) - 1
        token = longest_match[-1]
        while True:
            next_position = position - lengths[token]
            is_valid = next_position not in failed_positions
            if is_valid and tokens:
                key = tokens[-1] * vocab_size + token
                if (is_valid := pair_cache.get(key)) is None:
                    is_valid = pair_cache[key] = self._stay_apart(
                        tokens[-1], token, vocab_size
                    )
            if is_valid:
                tokens.append(token)
                if next_position < 0:
                    return tokens
                position = next_position
                token = longest_match[next_position]
                continue
            while next_shorter[token] is None:
                failed_positions.add(position)
                token = tokens.pop()
                position += lengths[token]
            token = next_shorter[token]

    def _stay_apart(self, left: int, right: int, rank_limit: int) -> bool:
        """Return True if no merge ranked below ``rank_limit`` crosses the two tokens' boundary.

        Undoes their merges in reverse order. At each step, the subtokens adjacent to the boundary
        must not form a merge that would have been applied earlier. The leftmost merge wins ties.
        """
        merge_pairs = self._halves
        token_strs = self._spellings
        while (
            self._ids.get(token_strs[left] + token_strs[right], rank_limit)
            >= rank_limit
        ):
            if merge_pairs[left] and (left > right or not merge_pairs[right]):
                rank_limit, left = left, merge_pairs[left][1]
            elif merge_pairs[right]:
                rank_limit = right + 1
                right = merge_pairs[right][0]
            else:
                return True
        return False

    def _last_merge(
        self, token_str: str, id_: int, reachable: dict[str, int]
    ) -> tuple | None:
        """Return the pair of earlier tokens that BPE merges into a token, or None if none does."""
        for split in range(1, len(token_str)):
            left = reachable.get(token_str[:split])
            right = reachable.get(token_str[split:])
            if (
                left is not None
                and right is not None
                and self._stay_apart(left, right, id_)
            ):
                return left, right
        return None
