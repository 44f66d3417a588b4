"""Per-task similarity search over two vector shards: query each graph with the other shard and verify the candidates."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from schemewatch.llm.small_world import HnswGraph, batch_slices

# The graphs are searched in single precision, so the candidate threshold is relaxed by this much.
_COSINE_TOLERANCE = 1e-4


@dataclass(frozen=True)
class LinkConfig:
    """Settings for linking vectors whose cosine similarity is at least `min_cosine`.

    The beam width starts at `first_beam` and doubles until a recall audit reaches `target_recall`. An audit samples up
    to `audit_probes` real queries, and adds `audit_probes` synthetic ones that lie just inside the threshold.
    """

    min_cosine: float = 0.95
    target_recall: float = 0.99
    first_beam: int = 8
    audit_probes: int = 256


class RecallAudit(NamedTuple):
    beam: int
    recall: float


def normalise_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise in double precision. Scaling by the largest component first avoids overflow and underflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


class Shard:
    """Unit `vectors` and their HNSW graph. `copies` holds the number of rows that each vector represents."""

    def __init__(
        self,
        vectors: np.ndarray,
        copies: np.ndarray,
        node_of: np.ndarray,
        layers: list[np.ndarray],
        config: LinkConfig,
    ) -> None:
        self.vectors = vectors
        self.copies = copies
        self.node_of = node_of
        self.rule = config
        order = np.argsort(node_of, kind="stable")
        group_starts = np.flatnonzero(np.diff(node_of[order], prepend=-1))
        self.members = np.split(order, group_starts[1:])
        points = vectors[order[group_starts]]
        self.graph = HnswGraph(points.astype(np.float32), layers)
        # By the triangle inequality, a query beyond this angle from a node cannot link to any of its members.
        min_member_cosine = np.minimum.reduceat(
            np.einsum("ij,ij->i", vectors, points[node_of])[order], group_starts
        )
        angle = np.arccos(min_member_cosine.clip(-1, 1)) + np.arccos(config.min_cosine)
        self.reach = np.cos(np.minimum(angle, np.pi)) - _COSINE_TOLERANCE

    def candidates(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate (query, node) pairs and a mask of *saturated* queries, whose full beam may have missed some."""
        pairs = []
        is_saturated = np.zeros(len(queries), bool)
        for batch, beam in self.graph.search(queries, beam_width):
            is_candidate = beam.cosines >= self.reach[beam.nodes]
            pairs.append(
                [np.nonzero(is_candidate)[0] + batch.start, beam.nodes[is_candidate]]
            )
            is_saturated[batch] = is_candidate[:, -1]
        return np.hstack(pairs), is_saturated

    def _probes(self, queries: np.ndarray) -> np.ndarray:
        """Sample queries and add synthetic probes just inside the threshold, as real links may be too rare to measure."""
        rng = np.random.default_rng(0)
        count = self.rule.audit_probes
        targets = self.vectors[rng.integers(len(self.vectors), size=count)]
        if targets.shape[1] > 1:
            orthogonal = rng.normal(size=targets.shape)
            orthogonal = normalise_vectors(
                orthogonal
                - targets * np.einsum("ij,ij->i", orthogonal, targets)[:, None]
            )
            angle = 0.999 * np.arccos(self.rule.min_cosine)
            targets = np.cos(angle) * targets + np.sin(angle) * orthogonal
        return np.vstack([targets, queries[rng.permutation(len(queries))[:count]]])

    def audit(self, queries: np.ndarray) -> RecallAudit:
        """Widen the beam until recall against brute force reaches the target, or the beam can hold every node."""
        probes, beam_width = self._probes(queries), self.rule.first_beam
        batches = batch_slices(len(probes), len(self.vectors))
        ground_truth = np.vstack(
            [
                probes[batch] @ self.vectors.T >= self.rule.min_cosine
                for batch in batches
            ]
        )
        probes, ground_truth = (
            probes[ground_truth.any(axis=1)],
            ground_truth[ground_truth.any(axis=1)],
        )
        while len(probes):
            pairs, is_saturated = self.candidates(probes, beam_width)
            retrieved = np.zeros((len(probes), len(self.members)), bool)
            retrieved[tuple(pairs)] = retrieved[is_saturated] = True
            recall = (
                (retrieved[:, self.node_of] & ground_truth).sum(axis=1)
                / ground_truth.sum(axis=1)
            ).mean()
            if recall >= self.rule.target_recall or beam_width >= len(self.members):
                return RecallAudit(beam_width, float(recall))
            beam_width *= 2
        return RecallAudit(beam_width, 1.0)

    def queried_by(self, other: "Shard") -> tuple[np.ndarray, np.ndarray, RecallAudit]:
        """Run `candidates` for the nodes of `other` with an audited beam width. If the audit fails, all are saturated."""
        audit = self.audit(other.vectors)
        if audit.recall < self.rule.target_recall:
            return np.empty((2, 0), int), np.arange(len(other.members)), audit
        (queries, nodes), is_saturated = self.candidates(other.vectors, audit.beam)
        return (
            np.stack([other.node_of[queries], nodes]),
            np.unique(other.node_of[is_saturated]),
            audit,
        )


class ShardLinks(NamedTuple):
    """Per vector, left shard first: the number of linked rows and the lowest index in its connected component."""

    links: np.ndarray
    anchors: np.ndarray
    audits: list[RecallAudit]


def link_shards(left: Shard, right: Shard) -> ShardLinks:
    """Find the links between two shards, or within one if both are the same.

    A candidate pair from either direction is verified once, in double precision, and counted for both endpoints. A
    saturated node is compared with the entire other shard, so the beam width never caps the number of links. Pairs are
    counted and merged into components as they are verified, without materialising an edge list.
    """
    pairs, saturated_left, audit = right.queried_by(left)
    reverse_pairs, saturated_right, reverse_audit = (
        (pairs, saturated_left, audit) if left is right else left.queried_by(right)
    )
    left_nodes, right_nodes = np.unique(np.hstack([pairs, reverse_pairs[::-1]]), axis=1)
    candidates_by_node = np.split(
        right_nodes, np.searchsorted(left_nodes, np.arange(1, len(left.members)))
    )
    saturated_mask = np.isin(np.arange(len(left.members)), saturated_left)
    right_indices = np.arange(len(right.vectors))
    saturated_members = np.flatnonzero(np.isin(right.node_of, saturated_right))

    offset = 0 if left is right else len(left.vectors)
    link_counts = np.zeros(offset + len(right_indices), np.int64)
    components = np.arange(offset + len(right_indices))
    for members, nodes, is_saturated in zip(
        left.members, candidates_by_node, saturated_mask, strict=True
    ):
        self_candidates = [members] if left is right else []
        candidates = (
            right_indices
            if is_saturated
            else np.unique(
                np.concatenate(
                    [
                        saturated_members,
                        *self_candidates,
                        *(right.members[n] for n in nodes),
                    ]
                )
            )
        )
        is_matched = np.zeros(len(candidates), bool)
        for rows in (
            members[batch]
            for batch in batch_slices(len(members), len(candidates))
            if len(candidates)
        ):
            is_linked = (
                left.vectors[rows] @ right.vectors[candidates].T >= left.rule.min_cosine
            )
            is_linked &= rows[:, None] < candidates + offset
            link_counts[rows] += is_linked @ right.copies[candidates]
            link_counts[candidates + offset] += left.copies[rows] @ is_linked
            is_matched |= is_linked.any(axis=0)
        if is_matched.any():
            components_to_merge = components[
                np.append(members, candidates[is_matched] + offset)
            ]
            components[np.isin(components, components_to_merge)] = (
                components_to_merge.min()
            )
    return ShardLinks(link_counts, components, [audit, reverse_audit])
