"""Compute features for DOM nodes and select main text nodes from their predicted scores."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from martwright.llm.pages.dom import (
    CELL,
    MAIN_CONTENT_MASK,
    HEADLINE,
    HINTS,
    PARAGRAPH,
    ROLES,
    TAG_HINTS,
    TEXT,
    DomForest,
)


class NodeArrays:
    """A columnar representation of a ``DomForest``, with one array element per node."""

    def __init__(self, forest: DomForest):
        columns = np.array(forest.nodes, np.int64).T.copy()
        (
            self.parent,
            self.role,
            self.hints,
            self._label,
            self._chars,
            self._linked,
            self._inline,
        ) = columns
        self.number = np.arange(len(forest.nodes))
        self.end = np.array(forest.ends)
        self.roots = np.array(forest.roots)
        self.page = np.repeat(
            np.arange(len(self.roots)), self.end[self.roots] - self.roots
        )
        self.root = self.roots[self.page]

    def features(self) -> np.ndarray:
        """Return the feature matrix, indexed as ``[feature, node]``."""
        return np.array(
            [*self._own(), *self._among_siblings(), *self._within_page()], np.float32
        )

    def labels(self) -> np.ndarray:
        """Return a mask of the nodes that contain main text in labelled pages."""
        return (
            self.below(
                (self._label[self._nearest(self._label != 0)] > 0) & (self.role == TEXT)
            )
            > 0
        )

    def decode(self, log_odds: np.ndarray) -> list[bool]:
        """Return the most likely selection of nodes in which every selected node's parent is also selected.

        Scores accumulate bottom-up: a node's score is its log odds plus its children's positive scores. High-confidence
        main text can therefore retain an uncertain container, while a container that is clearly boilerplate is pruned
        along with its uncertain paragraphs.
        """
        scores = log_odds.tolist()
        parents = self.parent.tolist()
        for node in reversed(range(len(scores))):
            if scores[node] > 0 and parents[node] != node:
                scores[parents[node]] += scores[node]
        selected = [True] * len(scores)
        for node, parent in enumerate(parents):
            selected[node] = selected[parent] and scores[node] > 0
        return selected

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree."""
        prefix_sums = np.cumulative_sum(values, include_initial=True)
        return prefix_sums[self.end] - prefix_sums[:-1]

    def _above(self, mask: np.ndarray) -> np.ndarray:
        """Count each node's ancestors (including itself) that match ``mask``."""
        return np.cumsum(mask) - np.cumsum(
            np.bincount(self.end[mask], minlength=len(mask) + 1)[:-1]
        )

    def _nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor (including itself) that matches ``mask``, falling back to the root."""
        ancestors = np.where(mask, self.number, self.parent)
        while not np.array_equal(ancestors, next_ancestors := ancestors[ancestors]):
            ancestors = next_ancestors
        return ancestors

    def _best_of_page(self, values: np.ndarray) -> np.ndarray:
        """For each node, return the first node with the highest value on the same page."""
        is_max = values == np.maximum.reduceat(values, self.roots)[self.page]
        return np.minimum.reduceat(
            np.where(is_max, self.number, len(values)), self.roots
        )[self.page]

    def _own(self) -> Iterator[np.ndarray]:
        """Yield features for each node's tag, attribute hints, depth, and subtree text and link density."""
        n_chars = self.below(self._chars)
        n_blocks = self.below(self.role == TEXT)
        yield from (self.role == role for role in range(len(ROLES)))
        yield from (self.role[self.parent], self.role[self.parent[self.parent]])
        yield from (self._above(self.hints >> bit & 1 > 0) for bit in range(len(HINTS)))
        yield from (
            self.hints & MAIN_CONTENT_MASK > 0,
            self.hints > MAIN_CONTENT_MASK,
            self._above(self.role != TEXT),
        )
        yield from (
            n_chars,
            n_blocks,
            n_chars / np.maximum(n_blocks, 1),
            n_chars / self.below(self._inline + 1),
        )
        link_density = self.below(self._linked) / np.maximum(n_chars, 1)
        yield from (
            link_density,
            link_density[self.parent],
            link_density[self._nearest(self.role >= CELL)],
        )

    def _among_siblings(self) -> Iterator[np.ndarray]:
        """Yield position and size features relative to siblings, for each node and its enclosing container."""
        n_chars = self.below(self._chars)
        container = self._nearest(self.role >= CELL)
        n_siblings = np.bincount(self.parent)[self.parent]
        n_same_role = np.bincount(
            parent_role_key := self.parent * len(ROLES) + self.role
        )[parent_role_key]
        char_ratio = n_chars / np.maximum(n_chars[self.parent], 1)
        position = (self.number - self.parent) / (self.end[self.parent] - self.parent)
        for values in (
            n_siblings,
            n_same_role / n_siblings,
            char_ratio,
            char_ratio * n_siblings,
            position,
        ):
            yield from (values, values[container])

    def _within_page(self) -> Iterator[np.ndarray]:
        """Yield features for nearest hinted ancestors and position relative to the densest container and headline."""
        non_link_chars = self.below(self._chars - self._linked)
        char_ratio = non_link_chars / np.maximum(non_link_chars[self.root], 1)
        container = self._nearest(self.role >= CELL)
        n_headlines = self.below(self.role == HEADLINE)
        n_articles = self.below(self.hints == TAG_HINTS["article"])
        boilerplate_node = self._nearest(self.hints > MAIN_CONTENT_MASK)
        content_node = self._nearest(
            (self.hints > 0) & (self.hints <= MAIN_CONTENT_MASK)
        )
        in_boilerplate = (boilerplate_node != self.root) & (
            n_headlines[boilerplate_node] == 0
        )
        n_content_articles = self.below(
            (self.hints & TAG_HINTS["article"] > 0) & ~in_boilerplate
        )
        yield from (
            in_boilerplate,
            self._above(in_boilerplate & (self.hints > MAIN_CONTENT_MASK)),
            np.sign(content_node - boilerplate_node),
        )
        yield from (
            self.hints[boilerplate_node] >> bit & 1 for bit in range(len(HINTS))
        )
        for node in (self.number, container, boilerplate_node, content_node):
            yield from (char_ratio[node], n_headlines[node] > 0, n_articles[node] > 0)
        yield from (
            n_headlines[self.root],
            n_content_articles[self.root] > 0,
            self.below(self.hints > MAIN_CONTENT_MASK)[boilerplate_node],
        )
        weighted_chars = np.bincount(
            container,
            (self._chars - self._linked) * np.where(in_boilerplate, 0.01, 1),
            len(container),
        )
        densest = self._best_of_page(weighted_chars)
        headline = self._best_of_page(
            np.where(self.role == HEADLINE, 1 + non_link_chars, 0)
        )
        headline_section = self._nearest(
            non_link_chars > 2 * non_link_chars[headline] + 40
        )[headline]
        for anchor in (
            densest,
            self.parent[densest],
            headline,
            container[headline],
            headline_section,
        ):
            relative_position = (self.number >= self.end[anchor]).astype(int) - (
                self.end <= anchor
            )
            yield from (relative_position, relative_position == 0)
        first_child_role = self.role[np.minimum(self.number + 1, self.end - 1)]
        n_paragraphs = np.bincount(container, self.role == PARAGRAPH, len(container))
        for node in (container, self.parent[container], container[headline]):
            yield from (
                weighted_chars[node] / np.maximum(weighted_chars[densest], 1),
                n_paragraphs[node],
                first_child_role[node],
            )
