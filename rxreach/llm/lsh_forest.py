"""MinHash signatures and LSH forest candidate search between two blocks of texts (Bawa et al., WWW 2005).

Each text has a *label* per tree: eight one-byte symbols, each derived from a MinHash of its word shingles. Two texts
match on a symbol with a probability of at least their Jaccard similarity. Sorted labels form a prefix trie, in which
texts that share a prefix occupy a contiguous range.
"""

import math
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa

from rxreach.llm.arrays import (
    chain_hash,
    hash_all,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    find_run_starts,
)

DEPTH = 8
# Skip verifying a pair if the probability of a true match having so few matching symbols is below this value.
SCREEN_MISS_PROBABILITY = 1e-9


@dataclass(frozen=True)
class LSHForest:
    """LSH forest for finding text pairs with a Jaccard similarity of at least ``threshold``.

    Similarity is computed over shingles of ``shingle_words`` words. A pair exactly at the threshold is found with a
    probability of at least ``recall``, and more similar pairs with a higher probability.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    trees: int = 32
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 < self.trees <= 256
            and self.recall_at(1, self.threshold) >= self.recall
        ):
            raise ValueError(
                "1 to 256 trees must be able to reach the recall at a threshold above 0 and up to 1"
            )

    def recall_at(
        self, depth: int, similarity: float | np.ndarray
    ) -> float | np.ndarray:
        """Return the probability that two texts share a ``depth``-symbol prefix in any tree and pass screening."""
        return 1 - (1 - similarity**depth) ** self.trees - SCREEN_MISS_PROBABILITY

    @property
    def least_depth(self) -> int:
        """The minimum prefix length that a search may need to reach the target recall."""
        return next(
            depth
            for depth in range(DEPTH, 0, -1)
            if self.recall_at(depth, self.threshold) >= self.recall
        )

    @cached_property
    def _multipliers(self) -> np.ndarray:
        return (
            np.random.default_rng(self.seed).integers(
                2**32, size=self.trees * DEPTH, dtype=np.uint32
            )
            | 1
        )

    @cached_property
    def _least_agreement(self) -> int:
        n_symbols = self.trees * DEPTH
        p_match = min(self.threshold, 1 - 1e-12)
        log_pmf = [
            math.log(math.comb(n_symbols, k))
            + k * math.log(p_match)
            + (n_symbols - k) * math.log1p(-p_match)
            for k in range(n_symbols)
        ]
        return int(np.searchsorted(np.cumsum(np.exp(log_pmf)), SCREEN_MISS_PROBABILITY))

    def words(self, text: bytes) -> list[bytes]:
        """Split text into ASCII-lowercased words, padding a non-empty result to at least one full shingle."""
        tokens = text.lower().split()
        return tokens + [b""] * (self.shingle_words - len(tokens)) if tokens else []

    def labels(self, text: bytes) -> tuple[np.ndarray, int]:
        """Return one integer label per tree (none if the text has no words) and the distinct shingle count."""
        hashes = hash_all(self.words(text))
        if not len(hashes):
            return np.empty(0, np.int64), 0
        n_shingles = len(hashes) - self.shingle_words + 1
        shingles = np.sort(
            reduce(
                chain_hash,
                (hashes[i : i + n_shingles] for i in range(self.shingle_words)),
            )
        )
        odd_hashes = shingles[find_run_starts(shingles)].astype(np.uint32)[:, None] | 1
        minima = (
            (odd_hashes[i : i + 512] * self._multipliers).min(axis=0)
            for i in range(0, len(odd_hashes), 512)
        )
        symbols = (reduce(np.minimum, minima) * np.uint32(0x9E3779B1) >> 24).astype(
            np.uint8
        )
        return symbols.view(">i8").astype(np.int64), len(odd_hashes)

    def _paths(self, labels: np.ndarray, depth: int, pad_byte: int) -> np.ndarray:
        """Build sortable trie keys from the tree index and the label's first ``depth`` symbols, plus padding."""
        paths = np.full((*labels.shape, 1 + DEPTH), pad_byte, np.uint8)
        paths[..., 0] = np.arange(self.trees)
        paths[..., 1 : 1 + depth] = labels.astype(">i8")[..., None].view(np.uint8)[
            ..., :depth
        ]
        return paths.view(f"S{1 + DEPTH}")[..., 0]

    def _weakest_links(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the minimum similarity of a match for each pair of set sizes, or infinity if none is possible."""
        total = left[:, None] + right
        overlap = np.ceil(total * self.threshold / (1 + self.threshold) - 1e-9)
        return np.where(
            overlap <= np.minimum(left[:, None], right),
            overlap / np.maximum(total - overlap, 1),
            np.inf,
        )

    def candidates(
        self,
        labels: tuple[np.ndarray, np.ndarray],
        sizes: tuple[np.ndarray, np.ndarray],
    ) -> np.ndarray:
        """Return a mask of the candidate pairs to verify, with the first block as rows and the second as columns.

        Each query starts at the leaves and shortens its prefix one symbol at a time. It stops once the least similar
        possible match among its unvisited texts would have been found with the target recall.
        """
        queries, indexed = labels
        leaves = self._paths(indexed, DEPTH, 0).ravel()
        order = np.argsort(leaves)
        trie = leaves[order]
        leaf_to_text = order // self.trees

        min_similarity = self._weakest_links(*sizes)
        visited = np.zeros(min_similarity.shape, bool)
        active = np.arange(len(queries))
        for depth in range(DEPTH, self.least_depth - 1, -1):
            low = np.searchsorted(trie, self._paths(queries[active], depth, 0).ravel())
            high = np.searchsorted(
                trie, self._paths(queries[active], depth, 255).ravel(), side="right"
            )
            visited[
                np.repeat(active.repeat(self.trees), high - low),
                leaf_to_text[concat_ranges(low, high - low)],
            ] = True
            min_unvisited = np.where(
                visited[active], np.inf, min_similarity[active]
            ).min(axis=1)
            active = active[
                self.recall_at(depth, np.minimum(min_unvisited, 1)) < self.recall
            ]
            if not len(active):
                break

        rows, columns = np.nonzero(visited & (min_similarity <= 1))
        n_matching = (
            queries[rows].view(np.uint8) == indexed[columns].view(np.uint8)
        ).sum(axis=1, dtype=np.uint16)
        candidate_mask = np.zeros_like(visited)
        candidate_mask[rows, columns] = n_matching >= self._least_agreement
        return candidate_mask

    def similarities(self, left: list[bytes], right: list[bytes]) -> np.ndarray:
        """Compute the exact Jaccard similarity of every left/right pair, using words rather than hashes."""
        docs = [self.words(text) for text in [*left, *right]]
        word_ids = (
            pa.array([word for tokens in docs for word in tokens])
            .dictionary_encode()
            .indices.to_numpy()
        )
        lengths = np.array([len(tokens) for tokens in docs])
        counts = lengths - self.shingle_words + 1
        ngrams = np.lib.stride_tricks.sliding_window_view(word_ids, self.shingle_words)
        ngrams = ngrams[concat_ranges(lengths_to_offsets(lengths)[:-1], counts)]
        packed = pa.Array.from_buffers(
            pa.binary(ngrams[0].nbytes),
            len(ngrams),
            [None, pa.py_buffer(ngrams.tobytes())],
        )
        postings = np.sort(
            packed.dictionary_encode().indices.to_numpy().astype(np.int64) * len(docs)
            + parent_indices(counts)
        )
        shingle_ids, doc_ids = np.divmod(postings[find_run_starts(postings)], len(docs))
        sizes = np.bincount(doc_ids)

        left_counts = np.bincount(shingle_ids, doc_ids < len(left))
        shared = (left_counts > 0) & (left_counts < np.bincount(shingle_ids))
        doc_ids = doc_ids[shared[shingle_ids]]
        shingle_ids = (np.cumsum(shared) - 1)[shingle_ids[shared[shingle_ids]]]
        overlap = np.zeros((len(left), len(right)))
        chunk_size = 4096
        for start in range(0, shared.sum(), chunk_size):
            low, high = np.searchsorted(shingle_ids, [start, start + chunk_size])
            incidence = np.zeros(
                (len(docs), shingle_ids[high - 1] + 1 - start), np.float32
            )
            incidence[doc_ids[low:high], shingle_ids[low:high] - start] = 1
            overlap += incidence[: len(left)] @ incidence[len(left) :].T
        return overlap / (sizes[: len(left), None] + sizes[len(left) :] - overlap)
