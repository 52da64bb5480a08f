"""A batched linear-chain conditional random field (Lafferty et al., 2001).

Sequences are sorted by length and stored in time-major order, so each forward-backward or Viterbi
step is one array operation over all active sequences. For most tokens, a score bound proves that
the tag is 0. These are pruned, and Viterbi runs on the remaining spans.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from stridelake.llm.texts import lengths_to_offsets, expand_ranges
from stridelake.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Tokens per chunk, sized so that their scores for every tag pair fit in the CPU cache.
_CACHED_TOKENS = 512
_SEQUENCES_PER_UPDATE = 48
_LEARNING_RATE = 0.3
_FORBIDDEN_SCORE = -1e4
# Added to score bounds, so that rounding error never prunes a run.
_ROUNDING_TOLERANCE = 0.01
# Paths whose scores are within this tolerance are treated as tied.
_TIE_TOLERANCE = 1e-9


class _TimeMajorLayout:
    """Time-major ordering: ``tokens`` indexes all first tokens, then all second ones, and so on."""

    def __init__(self, lengths: np.ndarray):
        starts = lengths_to_offsets(lengths)[:-1][np.argsort(-lengths, kind="stable")]
        widths = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        self.tokens = starts[expand_ranges(0 * widths, widths)] + np.repeat(
            np.arange(len(widths)), widths
        )
        offsets = lengths_to_offsets(widths).tolist()
        self.first = slice(0, offsets[1] if len(widths) else 0)
        # (previous step's start, start, end) for each time step after the first.
        self.moves = [
            (prev, *bounds) for prev, bounds in zip(offsets, pairwise(offsets[1:]))
        ]


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF with a ``weights`` row per feature and a ``transitions`` row per previous tag.

    An extra last row of ``transitions`` holds the start scores. Input is a matrix of feature ids,
    with a row per template and a column per token.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each token's tag on the highest-scoring path through its sequence."""
        token_count = features.shape[1]
        candidates = self._doubtful(features)
        scores = self._emissions(features[:, candidates])
        is_start = np.zeros(token_count + 1, bool)
        tags = np.zeros(token_count, np.int64)
        is_start[lengths_to_offsets(lengths)] = True
        span_starts = np.flatnonzero(
            is_start[candidates] | (np.diff(candidates, prepend=-2) > 1)
        )
        sizes = np.diff(span_starts, append=len(candidates))
        span_ends = span_starts + sizes - 1
        # Except at sequence boundaries, a span transitions from tag 0 and back to tag 0.
        scores[span_starts] += self.transitions[
            np.where(is_start[candidates[span_starts]], -1, 0)
        ]
        scores[span_ends[~is_start[candidates[span_ends] + 1]]] += self.transitions[
            :-1, 0
        ]
        tags[candidates], ties = self._viterbi(scores, sizes)
        if len(ties):
            # Rounding breaks ties and depends on pruned tokens too, so decode these in full.
            is_tied = np.zeros(len(lengths), bool)
            is_tied[np.searchsorted(np.cumsum(lengths), candidates[ties], "right")] = (
                True
            )
            token_mask = np.repeat(is_tied, lengths)
            sizes = lengths[is_tied]
            scores = self._emissions(features[:, token_mask])
            scores[lengths_to_offsets(sizes)[:-1]] += self.transitions[-1]
            tags[token_mask], _ = self._viterbi(scores, sizes)
        return tags

    def _doubtful(self, features: np.ndarray) -> np.ndarray:
        """Return the indices of tokens that may have a nonzero tag on the best path.

        A run of nonzero tags is on that path only if it scores at least as high as an all-zero run.
        A token's gain is bounded by its best nonzero tag with that tag's best incoming transition.
        """
        trans = self.transitions
        baseline = self.transitions[0, 0]
        in_gain = np.maximum(
            trans[:-1, 1:].max(axis=0) - baseline, trans[-1, 1:] - trans[-1, 0]
        )
        out_gain = trans[:-1, 0].max() - baseline + _ROUNDING_TOLERANCE
        margins = self.weights[:, 1:] - self.weights[:, :1]
        gains = np.empty(features.shape[1])
        for offset in range(0, len(gains), _CACHED_TOKENS):
            chunk = slice(offset, offset + _CACHED_TOKENS)
            tag_margins = margins.take(features[:, chunk], axis=0).sum(axis=0).T.copy()
            gains[chunk] = (tag_margins + in_gain[:, None]).max(axis=0)
        return _nonnegative_run_mask(gains, out_gain)

    def _viterbi(
        self, scores: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the tags on the best paths and the indices of tokens whose best tag is tied."""
        layout = _TimeMajorLayout(lengths)
        transitions = self.transitions[:-1]
        best = np.ascontiguousarray(scores[layout.tokens].T)
        for prev_start, start, end in layout.moves:
            for offset in range(start, end, _CACHED_TOKENS):
                width = min(end - offset, _CACHED_TOKENS)
                source = prev_start + offset - start
                path_scores = (
                    best[:, None, source : source + width] + transitions[:, :, None]
                )
                best[:, offset : offset + width] += path_scores.max(axis=0)
        tags = np.empty(len(layout.tokens), np.int64)
        for prev_start, start, end in reversed(layout.moves):
            tokens = layout.tokens[start:end]
            prev = best[:, prev_start : prev_start + end - start]
            tags[tokens] = best_tags = best[:, start:end].argmax(axis=0)
            prev += transitions[:, best_tags]
            prev += scores[tokens, best_tags]
        tags[layout.tokens[layout.first]] = best[:, layout.first].argmax(axis=0)
        return (
            tags,
            layout.tokens[(best >= best.max(axis=0) - _TIE_TOLERANCE).sum(axis=0) > 1],
        )

    def expectations(
        self, features: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Compute per-token tag marginals and expected transition counts by forward-backward."""
        layout = _TimeMajorLayout(lengths)
        emissions = self._emissions(features).astype(float)
        exp_emit = np.exp(emissions - emissions.max(axis=1, keepdims=True))[
            layout.tokens
        ]
        exp_trans = np.exp(self.transitions.astype(float))
        alpha = exp_emit.copy()
        beta = np.ones_like(exp_emit)
        counts = np.zeros_like(exp_trans)
        alpha[layout.first] = _normalize_rows(exp_emit[layout.first] * exp_trans[-1])
        for prev_start, start, end in layout.moves:
            incoming = alpha[prev_start : prev_start + end - start] @ exp_trans[:-1]
            alpha[start:end] = _normalize_rows(incoming * exp_emit[start:end])
        for prev_start, start, end in reversed(layout.moves):
            prev_step = slice(prev_start, prev_start + end - start)
            weighted_beta = exp_emit[start:end] * beta[start:end]
            outgoing = weighted_beta @ exp_trans[:-1].T
            normalizer = (alpha[prev_step] * outgoing).sum(axis=1, keepdims=True)
            counts[:-1] += (
                (alpha[prev_step] / normalizer).T @ weighted_beta * exp_trans[:-1]
            )
            beta[prev_step] = _normalize_rows(outgoing)
        marginals = np.empty_like(exp_emit)
        marginals[layout.tokens] = _normalize_rows(alpha * beta)
        counts[-1] = marginals[layout.tokens[layout.first]].sum(axis=0)
        return marginals, counts

    def _emissions(self, features: np.ndarray) -> np.ndarray:
        scores = np.empty(
            (features.shape[1], self.weights.shape[1]), self.weights.dtype
        )
        for offset in range(0, len(scores), _CACHED_TOKENS):
            chunk = slice(offset, offset + _CACHED_TOKENS)
            self.weights.take(features[:, chunk], axis=0).sum(axis=0, out=scores[chunk])
        return scores


def fit_crf(
    features: np.ndarray,
    tags: np.ndarray,
    lengths: np.ndarray,
    feature_count: int,
    allowed: np.ndarray,
    epochs: int,
    weight_decay: float = 1e-3,
) -> LinearChainCRF:
    """Maximise the tags' conditional likelihood with AdaGrad, over the ``allowed`` transitions.

    Each update also applies an L2 penalty of ``weight_decay`` to the weights it touches.
    """
    tag_count = allowed.shape[1]
    transitions = np.where(allowed, 0, _FORBIDDEN_SCORE).astype(np.float32)
    model = LinearChainCRF(
        np.zeros((feature_count, tag_count), np.float32), transitions
    )
    accumulators = [
        np.full(params.shape, 0.01) for params in (model.weights, model.transitions)
    ]
    starts = lengths_to_offsets(lengths)[:-1]
    rng = np.random.default_rng(0)
    prev_tags = np.roll(tags, 1)
    prev_tags[starts] = tag_count

    def apply_adagrad(
        params: np.ndarray, accumulator: np.ndarray, rows, grad: np.ndarray
    ) -> None:
        grad = grad + weight_decay * params[rows]
        accumulator[rows] += grad**2
        params[rows] -= _LEARNING_RATE * grad / np.sqrt(accumulator[rows])

    for _ in range(epochs):
        order = rng.permutation(len(lengths))
        for offset in range(0, len(order), _SEQUENCES_PER_UPDATE):
            batch = order[offset : offset + _SEQUENCES_PER_UPDATE]
            tokens = expand_ranges(starts[batch], lengths[batch])
            errors, transition_grads = model.expectations(
                features[:, tokens], lengths[batch]
            )
            errors[np.arange(len(tokens)), tags[tokens]] -= 1
            np.subtract.at(transition_grads, (prev_tags[tokens], tags[tokens]), 1)
            active_features, inverse = np.unique(
                features[:, tokens], return_inverse=True
            )
            grads = [
                np.bincount(inverse.ravel(), np.tile(err, len(features)))
                for err in errors.T
            ]
            apply_adagrad(
                model.weights, accumulators[0], active_features, np.transpose(grads)
            )
            apply_adagrad(
                model.transitions, accumulators[1], slice(None), transition_grads
            )
    return model


def _nonnegative_run_mask(gains: np.ndarray, bonus: float) -> np.ndarray:
    """Return the indices covered by any run whose total gain plus ``bonus`` is nonnegative."""
    prefix_sums = np.append(0, np.cumsum(gains, dtype=float))
    suffix_max = np.maximum.accumulate(prefix_sums[:0:-1])[::-1]
    return np.flatnonzero(
        suffix_max - np.minimum.accumulate(prefix_sums[:-1]) >= -bonus
    )


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)
