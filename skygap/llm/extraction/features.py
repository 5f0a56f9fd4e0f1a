"""Compute language-independent numeric features for every node in a forest."""

import numpy as np

from skygap.llm.extraction.dom import HINT_FLAGS, KIND_IDS, Forest
from skygap.llm.support.arrays import offsets_to_row_indices

_CONTENT_KINDS = ("article", "main")
_BOILERPLATE_KINDS = ("nav", "header", "footer", "aside", "form")


def build_node_features(forest: Forest) -> np.ndarray:
    """Build a feature matrix of shape ``(n_features, n_nodes)``."""
    builder = _NodeFeatureBuilder(forest)
    groups = (
        builder.element(),
        builder.density(),
        builder.siblings(),
        builder.ancestry(),
        builder.place(),
    )
    return np.array([feature for group in groups for feature in group], np.float32)


class _NodeFeatureBuilder:
    """Computes the feature groups and their shared aggregates. *Prose* means text outside links."""

    def __init__(self, forest: Forest) -> None:
        self.forest = forest
        self.number = np.arange(len(forest))
        self.root = forest.offsets[offsets_to_row_indices(forest.offsets)]
        self.is_leaf = forest.kind == KIND_IDS["text"]
        # Text nodes take their element-level features from their parent.
        self.holder = np.where(self.is_leaf, forest.parent, self.number)
        self.own_prose = forest.chars - forest.link_chars
        self.chars, self.prose = forest.subtree_sums(forest.chars), forest.subtree_sums(
            self.own_prose
        )
        self.page_share = _safe_ratio(self.prose, self.prose[self.root])
        self.headlines = forest.subtree_sums(
            self.own_prose * self.of_kind("headline")[forest.parent]
        )

        boilerplate_mask = self.of_kind(*_BOILERPLATE_KINDS) | (
            forest.hints & ~HINT_FLAGS["content"] > 0
        )
        content_mask = (
            self.of_kind(*_CONTENT_KINDS) | (forest.hints & HINT_FLAGS["content"] > 0)
        ) & ~boilerplate_mask
        self.frame = forest.nearest(boilerplate_mask)
        self.content = forest.nearest(content_mask)
        # An element containing the headline is treated as an article wrapper, regardless of its tag or attributes.
        self.apart = (
            forest.nearest(boilerplate_mask & (self.headlines == 0)) != self.root
        )

    def of_kind(self, *kinds: str) -> np.ndarray:
        return np.array([kind in kinds for kind in KIND_IDS])[self.forest.kind]

    def page_maximum(self, values: np.ndarray) -> np.ndarray:
        return np.repeat(
            np.maximum.reduceat(values, self.forest.offsets[:-1]),
            np.diff(self.forest.offsets),
        )

    def element(self) -> list[np.ndarray]:
        kinds = self.forest.kind[self.holder]
        return [
            self.is_leaf,
            self.forest.depth,
            *(kinds == kind_id for kind_id in range(1, KIND_IDS["article"])),
        ]

    def density(self) -> list[np.ndarray]:
        """Compute text length and density features for the subtrees of each node and its next two ancestors."""
        forest = self.forest
        features = [
            self.chars,
            self.page_share,
            1 - _safe_ratio(self.prose, self.chars),
            self.chars / (forest.end - self.number),
            _safe_ratio(forest.subtree_sums(forest.stops), self.chars),
            forest.subtree_sums(self.is_leaf),
        ]
        parents = forest.parent[self.holder]
        return [
            feature[nodes]
            for nodes in (self.number, parents, forest.parent[parents])
            for feature in features
        ]

    def siblings(self) -> list[np.ndarray]:
        parent = self.forest.parent
        n_nodes = len(self.forest)
        parent_kind_key = parent * len(KIND_IDS) + self.forest.kind
        paragraph_chars = np.bincount(
            parent, self.prose * self.of_kind("paragraph", "text"), n_nodes
        )
        features = [
            np.bincount(parent, minlength=n_nodes)[parent],
            np.bincount(parent_kind_key)[parent_kind_key],
            _safe_ratio(self.chars, self.chars[parent]),
            _safe_ratio(paragraph_chars, self.prose[self.root])[parent],
            _safe_ratio(paragraph_chars, self.chars)[parent],
        ]
        return [feature[self.holder] for feature in features]

    def ancestry(self) -> list[np.ndarray]:
        """For each semantic tag and attribute hint, compute the nearest matching ancestor's page share; 2 if none."""
        forest = self.forest
        masks = [self.of_kind(kind) for kind in _CONTENT_KINDS + _BOILERPLATE_KINDS]
        masks += [forest.hints & hint > 0 for hint in HINT_FLAGS.values()]
        ancestors = [*map(forest.nearest, masks), self.frame, self.content]
        return [
            *(
                np.where(nodes == self.root, 2, self.page_share[nodes])
                for nodes in ancestors
            ),
            self.apart,
            forest.depth[self.frame] - forest.depth[self.content],
            (self.headlines[self.content] > 0) & (self.content != self.root),
        ]

    def place(self) -> list[np.ndarray]:
        """Compute each node's position in the page, and relative to the headline and the element with most direct prose."""
        forest, n_nodes = self.forest, len(self.forest)
        content_prose = self.own_prose * ~self.apart
        container = np.where(
            self.of_kind("paragraph")[self.holder],
            forest.parent[self.holder],
            self.holder,
        )
        offset = np.cumsum(self.own_prose) - self.own_prose
        totals = forest.subtree_sums(content_prose)
        features = [
            _safe_ratio(offset - offset[self.root], self.prose[self.root]),
            _safe_ratio(totals, totals[self.root]),
        ]
        for weight in (
            np.bincount(container, content_prose, n_nodes),
            self.headlines * self.of_kind("headline"),
        ):
            max_weight = self.page_maximum(weight)
            is_reference = (weight == max_weight) & (weight > 0)
            common_ancestor = forest.nearest(forest.subtree_sums(is_reference) > 0)
            reference_depth = self.page_maximum(forest.depth * is_reference)
            references_seen = np.cumsum(is_reference)
            features += [
                np.where(
                    max_weight > 0, reference_depth - forest.depth[common_ancestor], -1
                ),
                forest.depth[self.holder] - forest.depth[common_ancestor],
                references_seen - (references_seen - is_reference)[self.root] > 0,
            ]
        return features


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
