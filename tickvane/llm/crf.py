"""A linear-chain conditional random field over sparse features, fitted here and decoded by Viterbi."""

from __future__ import annotations

from collections import Counter

import numpy as np

Chain = list[list[str]]  # the names of the features that each element of a sequence has


class LinearChain:
    """Tags sequences whose elements each have a set of named features.

    Each feature has a weight per tag, each pair of neighbouring tags one weight;
    a sequence begins and ends in the first tag.
    """

    def __init__(self, tags: tuple[str, ...]):
        self.tags = tags
        self.features: dict[str, int] = {}
        self.emission = np.zeros((1, len(tags)))
        self.transition = np.zeros((len(tags), len(tags)))

    def _rows(self, chain: Chain) -> list[list[int]]:
        """Known features of each element; number 0 is the bias, which all have."""
        return [[0, *(i for name in names if (i := self.features.get(name)) is not None)] for names in chain]

    def fit(self, chains: list[Chain], tagged: list[list[int]], min_count: int = 2, penalty: float = 0.02,
            steps: int = 250, rate: float = 0.15) -> LinearChain:
        """Maximise the likelihood of the given tags by gradient steps over all sequences at once.

        Features seen in fewer than ``min_count`` elements are left out. Without
        any sequence every element gets the first tag.
        """
        counts = Counter(name for chain in chains for names in chain for name in set(names))
        self.features = {name: i + 1 for i, name in enumerate(sorted(n for n, c in counts.items() if c >= min_count))}
        k = len(self.tags)
        self.emission, self.transition = np.zeros((len(self.features) + 1, k)), np.zeros((k, k))
        used = sorted((i for i in range(len(chains)) if chains[i]), key=lambda i: -len(chains[i]))
        if not used:
            self.emission[0, 0] = 1.0
            return self
        lengths = np.array([len(chains[i]) for i in used])
        rows = [r for i in used for r in self._rows(chains[i])]
        flat, sizes = np.concatenate(rows), np.array([len(r) for r in rows])
        first = np.r_[0, np.cumsum(sizes)[:-1]]
        tags = np.concatenate([tagged[i] for i in used])
        base = np.r_[0, np.cumsum(lengths)[:-1]]
        # at[t]: the elements at position t of all sequences long enough, longest first
        at = [base[lengths > t] + t for t in range(lengths[0])]
        gold = np.zeros_like(self.transition)
        for t in range(1, len(at)):
            np.add.at(gold, (tags[at[t] - 1], tags[at[t]]), 1)
        np.add.at(gold, (0, tags[base]), 1)
        np.add.at(gold, (tags[base + lengths - 1], 0), 1)
        truth = np.eye(k)[tags]
        moments = [np.zeros_like(self.emission), np.zeros_like(self.transition)]
        for _ in range(steps):
            score = np.add.reduceat(self.emission[flat], first)
            marginal, pairs = self._marginals(score, at, lengths, base)
            gap = np.repeat((truth - marginal), sizes, axis=0)
            slope = [np.stack([np.bincount(flat, gap[:, j], len(self.emission)) for j in range(k)], axis=1)
                     - penalty * self.emission, gold - pairs - penalty * self.transition]
            for weights, g, m in zip((self.emission, self.transition), slope, moments):
                m += g * g
                weights += rate * g / (np.sqrt(m) + 1e-8)
        return self

    def _marginals(self, score: np.ndarray, at: list[np.ndarray], lengths: np.ndarray,
                   base: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tag probabilities of each element and expected counts of neighbouring tags (forward and backward)."""
        def total(x, axis):
            top = x.max(axis=axis, keepdims=True)
            return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)

        move = self.transition
        ahead, behind = np.empty_like(score), np.empty_like(score)
        ahead[at[0]] = score[at[0]] + move[0]
        for here in at[1:]:
            ahead[here] = score[here] + total(ahead[here - 1][:, :, None] + move[None], 1)
        ends = base + lengths - 1
        behind[ends] = move[:, 0]
        for here in reversed(at[1:]):
            behind[here - 1] = total(move[None] + (score[here] + behind[here])[:, None, :], 2)
        norm = np.repeat(total(ahead[ends] + move[:, 0], 1), lengths)
        marginal = np.exp(ahead + behind - norm[:, None])
        pairs = np.zeros_like(move)
        for here in at[1:]:
            pairs += np.exp(ahead[here - 1][:, :, None] + move[None] + (score[here] + behind[here])[:, None, :]
                            - norm[here][:, None, None]).sum(axis=0)
        pairs[0] += marginal[base].sum(axis=0)
        pairs[:, 0] += marginal[ends].sum(axis=0)
        return marginal, pairs

    def decode(self, chain: Chain) -> list[int]:
        """The most likely tags of a sequence (Viterbi); of equally likely ones, the earlier tag."""
        return self.decode_scores(np.array([self.emission[row].sum(axis=0) for row in self._rows(chain)]))

    def decode_scores(self, scores: np.ndarray) -> list[int]:
        """``decode`` for elements whose weights are already summed, one row of ``scores`` each."""
        if not len(scores):
            return []
        best = self.transition[0] + scores[0]
        came = []
        for score in scores[1:]:
            reach = best[:, None] + self.transition
            came.append(reach.argmax(axis=0))
            best = reach.max(axis=0) + score
        tag = int((best + self.transition[:, 0]).argmax())
        out = [tag]
        for back in reversed(came):
            tag = int(back[tag])
            out.append(tag)
        return out[::-1]

    def open_elements(self, scores: np.ndarray) -> np.ndarray:
        """Whether each element could have another tag than the first in the most likely sequence.

        Where even the best neighbours do not make up for the lower score, it cannot;
        such elements part a sequence into pieces that can be decoded by themselves.
        """
        move = self.transition
        gain = (move - move[:, :1]).max(axis=0) + (move - move[:1]).max(axis=1)
        return (scores[:, 1:] - scores[:, :1] + gain[1:] >= 0).any(axis=1)
