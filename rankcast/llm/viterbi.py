"""SentencePiece segmentation using a single Viterbi pass over the trie of all input words.

Sorting the words gives a depth-first traversal of their trie. The forward pass keeps one lattice node per character
of the current branch, so each word reuses the nodes of the prefix it shares with the previous word.

In a unigram model, a path's score is the sum of its piece scores. BPE scores are merge priorities and cannot be
summed. Instead, a transition between two pieces is valid only if applying BPE to their concatenation yields the same
two pieces (Berglund and van der Merwe 2023). Exactly one valid path reaches each node: the BPE segmentation.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

# Subtracted from the lowest piece score to score out-of-vocabulary characters in a unigram model.
UNKNOWN_PENALTY = 10.0
MAX_CACHE_ENTRIES = 150_000


@dataclass(frozen=True)
class Vocabulary:
    """A model's normal pieces, with a plain space as the word boundary marker.

    Attributes:
        merges: Whether ``scores`` are BPE merge priorities rather than log probabilities.
        byte_ids: The 256 byte-fallback ids that encode unknown characters. If empty, ``unknown_id`` is used.
    """

    ids: Mapping[str, int]
    scores: Mapping[str, float]
    merges: bool
    byte_ids: Sequence[int] = ()
    unknown_id: int = -1


class _BoundedCache(dict):
    def __init__(self, compute):
        self.compute = compute

    def __missing__(self, key):
        if len(self) >= MAX_CACHE_ENTRIES:
            self.clear()
        value = self[key] = self.compute(key)
        return value


class Segmenter:
    """Per-task word segmenter with bounded caches of transitions between pieces."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.openings = {
            piece[:end] for piece in vocabulary.ids for end in range(1, len(piece) + 1)
        }
        self.unknown_score = (
            min(vocabulary.scores.values(), default=0.0) - UNKNOWN_PENALTY
        )
        self.arcs, self.follows, self.merge_steps = (
            _BoundedCache(self._arcs),
            _BoundedCache(self._follows),
            _BoundedCache(self._merge_steps),
        )

    def segment(self, words: Iterable[str]) -> Iterator[list[int]]:
        """Yield the piece ids of each word. Any input order works, but sorted input maximises prefix reuse."""
        arcs = self.arcs
        can_follow = self.follows
        is_bpe = self.vocabulary.merges
        has_byte_fallback = bool(self.vocabulary.byte_ids)
        # Each node is (extendable suffix, best path score, last piece, that piece's ids, backpointer).
        lattice, prev_word = [("", 0.0, "", (), None)], ""
        for word in words:
            prefix_length = 0
            for char, prev_word_char in zip(word, prev_word):
                if char != prev_word_char:
                    break
                prefix_length += 1
            del lattice[prefix_length + 1 :]
            best, prev_word = lattice[-1], word
            for next_char in word[prefix_length:]:
                suffix, pieces = arcs[best[0] + next_char]
                best = None
                for piece, offset, score, ids in pieces:
                    prev_node = lattice[offset]
                    if is_bpe:
                        if can_follow[prev_node[2], piece]:
                            best = (suffix, 0.0, piece, ids, prev_node)
                            break
                    elif best is None or prev_node[1] + score > best[1]:
                        best = (suffix, prev_node[1] + score, piece, ids, prev_node)
                lattice.append(best)
            path = []
            while best is not None:
                path += best[3]
                best = best[4]
            yield (
                path[::-1]
                if has_byte_fallback
                else self._with_unknown_runs_joined(path[::-1])
            )

    def _with_unknown_runs_joined(self, path: list[int]) -> list[int]:
        unknown_id = self.vocabulary.unknown_id
        return [
            piece_id
            for prev_id, piece_id in zip([None, *path], path)
            if not prev_id == piece_id == unknown_id
        ]

    def _arcs(
        self, text: str
    ) -> tuple[str, list[tuple[str, int, float, tuple[int, ...]]]]:
        """Return the longest suffix that is a prefix of some piece, and the pieces that end ``text``, longest first.

        Each piece's ids are reversed because paths are reconstructed by backtracking.
        """
        vocab = self.vocabulary
        suffixes = [text[start:] for start in range(len(text))]
        pieces = [
            (suffix, -len(suffix), vocab.scores[suffix], (vocab.ids[suffix],))
            for suffix in suffixes
            if suffix in vocab.ids
        ]
        if text[-1] not in vocab.ids:
            fallback_ids = (
                [vocab.byte_ids[byte] for byte in text[-1].encode()]
                if vocab.byte_ids
                else [vocab.unknown_id]
            )
            pieces.append((text[-1], -1, self.unknown_score, tuple(fallback_ids[::-1])))
        return (
            next((suffix for suffix in suffixes if suffix in self.openings), ""),
            pieces,
        )

    def _merge_steps(self, piece: str) -> list[tuple[str, str, float]] | None:
        """Return (first symbol, last symbol, next merge priority) per BPE step, or None if the piece is unreachable."""
        scores = self.vocabulary.scores
        symbols = list(piece)
        steps = []
        while len(symbols) > 1:
            priorities = [
                scores.get(left + right, -math.inf)
                for left, right in zip(symbols, symbols[1:])
            ]
            if (max_priority := max(priorities)) == -math.inf:
                return None
            steps.append((symbols[0], symbols[-1], max_priority))
            index = priorities.index(max_priority)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return [*steps, (piece, piece, -math.inf)]

    def _follows(self, pair: tuple[str, str]) -> bool:
        """Check that BPE builds two adjacent pieces without merging across their boundary. Leftmost merges win ties."""
        scores = self.vocabulary.scores
        left_steps = self.merge_steps[pair[0]]
        right_steps = self.merge_steps[pair[1]]
        if right_steps is None or not pair[0]:
            return right_steps is not None
        left_index = right_index = 0
        while True:
            (_, last, left_priority), (first, _, right_priority) = (
                left_steps[left_index],
                right_steps[right_index],
            )
            boundary_priority = scores.get(last + first, -math.inf)
            if (
                boundary_priority > left_priority
                and boundary_priority >= right_priority
            ):
                return False
            if left_priority == right_priority == -math.inf:
                return True
            if left_priority >= right_priority:
                left_index += 1
            else:
                right_index += 1
