"""Build segments of a Merkle tree's append-only log, which stores nodes in postorder.

A node's log index depends only on subtree sizes. Segments can therefore be built independently,
and proofs can locate sibling nodes without pointers or key lookups.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from stridelake.llm.tasks import list_array
from stridelake.llm.texts import binary_array, lengths_to_offsets
from stridelake.session import register_pickle_by_value

register_pickle_by_value(__name__)

SEGMENT_SCHEMA = (
    "tree string, block bigint, size bigint, is_last boolean, top string,"
    " places array<bigint>, levels array<bigint>, digests binary"
)
# Concatenated digests of the left and right siblings at each level, from leaf to root.
PROOF_SCHEMA = "array<struct<left: string, right: string>>"

_HEX_DIGITS = 64


@dataclass(frozen=True)
class TreeShape:
    """Merkle tree layout in which each parent hashes ``fan_out`` consecutive nodes.

    The last parent on a level may have fewer children. Each builder computes ``builder_levels``
    levels over an aligned block of nodes. Tier 0 builders read the leaves, tier 1 builders read
    the subtree roots from tier 0, and so on.
    """

    fan_out: int = 3
    builder_levels: int = 8

    def __post_init__(self):
        if self.fan_out < 2 or self.builder_levels < 1:
            raise ValueError(
                "a node needs room for two children, and a builder a level to build"
            )

    @property
    def block_size(self) -> int:
        return self.fan_out**self.builder_levels

    def height(self, num_leaves: int) -> int:
        """Return the root level of a tree with ``num_leaves`` leaves at level 0."""
        return 0 if num_leaves <= 1 else 1 + self.height(-(-num_leaves // self.fan_out))

    def tiers(self, num_leaves: int) -> int:
        return max(-(-self.height(num_leaves) // self.builder_levels), 1)

    def levels_of(self, tier: int, num_leaves: int) -> np.ndarray:
        """Return the levels whose nodes are hashed by the builders in ``tier``."""
        start = tier * self.builder_levels
        return np.arange(
            start, min(start + self.builder_levels, self.height(num_leaves))
        )

    def place(self, level, position, num_leaves: int):
        """Return a node's postorder index in the log. Accepts scalars or arrays.

        The node's last leaf is preceded by all complete subtrees of earlier leaves, and followed
        by its own ancestors up to the node.
        """
        last_leaf = np.minimum((position + 1) * self.fan_out**level, num_leaves) - 1
        return level + sum(
            last_leaf // self.fan_out**i for i in range(self.height(num_leaves) + 1)
        )


def build_segment(inputs: pa.Table, tier: int, shape: TreeShape) -> pa.Table:
    """Build one ``SEGMENT_SCHEMA`` row from a block of (tree, block, size, position, digest)."""
    inputs = inputs.sort_by("position")
    num_leaves = inputs["size"][0].as_py()
    base_level = tier * shape.builder_levels
    num_levels = len(shape.levels_of(tier, num_leaves))
    heights, digests = zip(
        *_iter_postorder_nodes(inputs["digest"].to_pylist(), num_levels, shape.fan_out)
    )
    heights = np.array(heights)
    input_log_indices = shape.place(
        base_level, inputs["position"].to_numpy(), num_leaves
    )
    return pa.table(
        {name: inputs[name][:1] for name in ("tree", "block", "size")}
        | {
            "is_last": [tier == shape.tiers(num_leaves) - 1],
            "top": [digests[-1]],
            "places": [input_log_indices[np.cumsum(heights == 0) - 1] + heights],
            "levels": [base_level + heights],
            "digests": [bytes.fromhex("".join(digests))],
        }
    )


def _iter_postorder_nodes(
    inputs: list[str], num_levels: int, fan_out: int
) -> Iterator[tuple[int, str]]:
    """Yield (height above the inputs, digest) for the inputs and their ancestors in postorder."""
    pending_children = [[] for _ in range(num_levels)]
    for count, digest in enumerate(inputs, 1):
        yield 0, digest
        for height, children in enumerate(pending_children, 1):
            children.append(digest)
            if len(children) < fan_out and count < len(inputs):
                break
            digest = hashlib.sha256("".join(children).encode()).hexdigest()
            children.clear()
            yield height, digest


def extract_proofs(
    segment: pa.Table, positions: np.ndarray, tier: int, shape: TreeShape
) -> pa.Array:
    """Return inclusion proofs (``PROOF_SCHEMA``) for the segment inputs at ``positions``.

    Each proof lists the siblings within the segment, followed by the segment root's ``proof``.
    """
    num_leaves = segment["size"][0].as_py()
    fan_out = shape.fan_out
    levels = shape.levels_of(tier, num_leaves)[None, :, None]
    path = positions[:, None, None] // fan_out ** (levels - tier * shape.builder_levels)
    siblings = path - path % fan_out + np.arange(fan_out)
    digest_indices = np.searchsorted(
        segment["places"][0].values.to_numpy(),
        shape.place(levels, siblings, num_leaves),
    )
    hex_digests = np.frombuffer(segment["digests"][0].as_py().hex().encode(), np.uint8)

    def concat_digests(mask: np.ndarray) -> pa.Array:
        offsets = lengths_to_offsets(mask.sum(axis=2).ravel()) * _HEX_DIGITS
        digits = hex_digests.reshape(-1, _HEX_DIGITS)[digest_indices[mask]]
        return binary_array(offsets, digits.ravel()).cast(pa.string())

    root_proof = segment["proof"][0].values
    sibling_digests = [
        concat_digests(siblings < path),
        concat_digests((siblings > path) & (siblings * fan_out**levels < num_leaves)),
    ]
    steps = pa.StructArray.from_arrays(sibling_digests, type=root_proof.type)
    local_indices = np.arange(len(steps)).reshape(len(positions), levels.size)
    step_indices = np.hstack(
        [
            local_indices,
            np.tile(len(steps) + np.arange(len(root_proof)), (len(positions), 1)),
        ]
    )
    offsets = np.arange(len(positions) + 1) * step_indices.shape[1]
    return list_array(
        offsets, pa.concat_arrays([steps, root_proof]).take(step_indices.ravel())
    )
