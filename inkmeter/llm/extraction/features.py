"""Per-node feature extraction from HTML pages for the tree CRF."""

import re
from collections.abc import Sequence
from itertools import chain

import numpy as np

from inkmeter.llm.batches import lengths_to_offsets, offsets_to_segment_ids
from inkmeter.llm.extraction.dom import (
    CHROME,
    HEADER,
    HEADING,
    HEADLINE,
    LANDMARK,
    NAMED_CONTENT,
    PARAGRAPH,
    TEXT,
    parse_blocks,
)
from inkmeter.llm.extraction.tree_model import TreeFeatures, Forest

BLOCK_SEPARATOR = "\n\n"

# Prior feature weights based on common web conventions. Training starts from these and regularizes toward them,
# so a feature that never appears in the labelled pages keeps a sensible weight.
NODE_PRIOR = {
    "bias": -2.5,
    "in_core": 3.0,
    "in_landmark": 3.0,
    "beside_landmark": -3.0,
    "in_named_content": 0.5,
    "in_chrome": -14.0,
    "link_share": -5.0,
    "length": 1.0,
    "ends_sentence": 0.5,
    "in_paragraph": 0.5,
    "is_headline": 7.0,
    "is_notice": -4.0,
}
# Prior transition weights for entering and leaving content, each for an element and for a text node.
EDGE_PRIOR = [-1.0, -2.0, -1.0, -2.0]
PRIOR_WEIGHTS = np.array([*NODE_PRIOR.values(), *EDGE_PRIOR])

# Phrases typical of notices and ads. Only matched in text nodes of up to MAX_NOTICE_LENGTH characters.
NOTICE_PATTERN = re.compile(
    r"©|advertisement|all rights reserved|cookies|newsletter|privacy policy|sponsored|subscribe"
)
MAX_NOTICE_LENGTH = 240
SENTENCE_ENDS = (".", "!", "?", "。", '"', "”")

# Scoring for a page's main container: the fraction of a container's prose score propagated to its parent, and the
# score multipliers for containing the headline, containing the headline and paragraphs, or being inside a landmark.
NESTED_SHARE = 0.6
HEADLINE_FAVOUR = 1.5
TITLED_PROSE_FAVOUR = 8
LANDMARK_FAVOUR = 4


class PageBatch:
    """The DOM nodes of one or more pages, stored as flat arrays."""

    def __init__(self, htmls: Sequence[str]):
        pages = [parse_blocks(html) for html in htmls]
        self.offsets = lengths_to_offsets([len(nodes) for nodes in pages])
        self.page_of = offsets_to_segment_ids(self.offsets)
        parents, depths, markup_flags, self.texts, link_lengths = zip(
            *chain.from_iterable(pages)
        )
        self.forest = Forest(
            np.array(parents) + self.offsets[self.page_of], np.array(depths)
        )
        self.marks = np.array(markup_flags)
        self.own_lengths = np.array([len(text) for text in self.texts])
        self.lengths = self.forest.subtree_sums(self.own_lengths)
        self.link_lengths = self.forest.subtree_sums(np.array(link_lengths))
        self.is_notice = np.array(
            [
                0 < len(t) <= MAX_NOTICE_LENGTH
                and bool(NOTICE_PATTERN.search(t.lower()))
                for t in self.texts
            ]
        )

    def joined(self, mask: np.ndarray) -> list[str]:
        """Join the text nodes selected by ``mask`` into one string per page, in document order."""
        text_indices = np.flatnonzero(mask & self._marked(TEXT))
        indices_by_page = np.split(
            text_indices, np.searchsorted(text_indices, self.offsets[1:-1])
        )
        return [
            BLOCK_SEPARATOR.join([self.texts[i] for i in indices.tolist()])
            for indices in indices_by_page
        ]

    def marked_content(self) -> np.ndarray:
        """Return a mask of nodes in the article's landmark, excluding boilerplate and link-only non-heading nodes."""
        is_boilerplate = self._in_chrome(self.marks)
        in_landmark = self._landmark_around(
            self._core(is_boilerplate, self.marks), is_boilerplate, self.marks
        )
        return (
            in_landmark
            & ~is_boilerplate
            & ((self.link_lengths < self.lengths) | self._marked(HEADING))
        )

    def labels(self, main_texts: Sequence[str]) -> np.ndarray:
        """Label as content each text node matching a block of the main text, and each element that is mostly such text.

        Ancestors of the innermost element containing all matched text are labelled as non-content.
        """
        blocks = [
            {" ".join(block.split()) for block in text.split(BLOCK_SEPARATOR)}
            for text in main_texts
        ]
        is_match = np.array(
            [
                text in blocks[page]
                for text, page in zip(self.texts, self.page_of.tolist())
            ]
        )
        content_lengths = self.forest.subtree_sums(
            self.own_lengths * (is_match & ~self._in_chrome(self.marks))
        )
        labels = (content_lengths > 0) & (2 * content_lengths >= self.lengths)
        has_all_content = (
            (content_lengths == self._of_page(content_lengths))
            & ~self._marked(TEXT)
            & (self.forest.depths > 0)
        )
        labels[self.forest.parents[has_all_content]] = False
        return labels

    def evidence(self, hide_markup: bool = False) -> TreeFeatures:
        """Build node and edge features. With ``hide_markup``, treat every container as an unnamed ``div``."""
        markup_flags = (
            self.marks & ~(CHROME | HEADER | LANDMARK | NAMED_CONTENT)
            if hide_markup
            else self.marks
        )
        is_text = self._marked(TEXT)
        is_boilerplate = self._in_chrome(markup_flags)
        is_main_container = self._core(is_boilerplate, markup_flags)
        in_landmark = self._landmark_around(
            is_main_container, is_boilerplate, markup_flags
        )
        is_headline = self._marked(HEADLINE)
        features = {
            "bias": np.ones(len(markup_flags)),
            "in_core": self.forest.at_or_below(is_main_container),
            "in_landmark": in_landmark,
            "beside_landmark": ~in_landmark
            & (self._of_page(self.forest.subtree_sums(in_landmark)) > 0),
            "in_named_content": self.forest.at_or_below(
                (markup_flags & NAMED_CONTENT) > 0
            ),
            "in_chrome": is_boilerplate,
            "link_share": self.link_lengths / self.lengths.clip(min=1),
            "length": is_text * np.minimum(np.log1p(self.lengths) / np.log(500), 1),
            "ends_sentence": [text.endswith(SENTENCE_ENDS) for text in self.texts],
            "in_paragraph": is_text & self._marked(PARAGRAPH),
            "is_headline": is_headline
            & self._near(is_main_container, is_headline & ~is_boilerplate),
            "is_notice": self.is_notice,
        }
        feature_matrix = (
            np.column_stack([features[name] for name in NODE_PRIOR])
            * (self.lengths > 0)[:, None]
        )
        return TreeFeatures(
            self.forest,
            feature_matrix,
            np.column_stack([~is_text, is_text]).astype(np.float64),
        )

    def _marked(self, flag: int) -> np.ndarray:
        return (self.marks & flag) > 0

    def _of_page(self, values: np.ndarray) -> np.ndarray:
        """Return, for each node, the value at the root of its page."""
        return values[self.offsets[self.page_of]]

    def _holding(self, mask: np.ndarray) -> np.ndarray:
        return self.forest.subtree_sums(mask) > 0

    def _holding_all(self, mask: np.ndarray) -> np.ndarray:
        counts = self.forest.subtree_sums(mask)
        return (counts > 0) & (counts == self._of_page(counts))

    def _innermost(self, mask: np.ndarray) -> np.ndarray:
        return mask & (self.forest.subtree_sums(mask) == 1)

    def _in_chrome(self, markup_flags: np.ndarray) -> np.ndarray:
        """Return a mask of boilerplate nodes, excluding the article's own header and elements that wrap the article."""
        has_headline = self._holding((markup_flags & HEADLINE) > 0)
        has_landmark = self._holding((markup_flags & LANDMARK) > 0)
        has_most_text = 2 * self.lengths > self._of_page(self.lengths)
        is_wrapper = (
            np.where(self._of_page(has_headline), has_headline, has_landmark)
            & has_most_text
        )
        is_wrapper |= has_landmark & self._holding_all((markup_flags & HEADLINE) > 0)
        in_article = self.forest.at_or_below((markup_flags & LANDMARK) > 0) | (
            (markup_flags & NAMED_CONTENT) > 0
        )
        is_boilerplate = ((markup_flags & CHROME) > 0) | (
            (markup_flags & HEADER) > 0
        ) & ~(in_article & has_headline)
        return self.forest.at_or_below(is_boilerplate & ~is_wrapper)

    def _core(self, is_boilerplate: np.ndarray, markup_flags: np.ndarray) -> np.ndarray:
        """Return a mask of each page's main container, chosen by a prose score that decays with container nesting."""
        parents = self.forest.parents
        is_container = ~self._marked(TEXT | PARAGRAPH | HEADING)
        prose_score = (self.lengths - self.link_lengths) * (
            self._marked(TEXT) & ~is_boilerplate & ~self.is_notice
        )
        for level in reversed(self.forest.levels):
            np.add.at(
                prose_score,
                parents[level],
                prose_score[level] * np.where(is_container[level], NESTED_SHARE, 1.0),
            )
        has_headline, has_paragraph = (
            np.isin(
                np.arange(len(markup_flags)),
                parents[self._marked(flag) & ~is_boilerplate],
            )
            for flag in (HEADLINE, PARAGRAPH)
        )
        in_any_landmark = self.forest.at_or_below((markup_flags & LANDMARK) > 0)
        boost = np.select(
            [has_headline & has_paragraph, has_headline],
            [TITLED_PROSE_FAVOUR, HEADLINE_FAVOUR],
            1,
        )
        score = (
            prose_score
            * is_container
            * boost
            * np.where(in_any_landmark, LANDMARK_FAVOUR, 1)
        )
        best_indices = np.lexsort((-score, self.page_of))[self.offsets[:-1]]
        return np.isin(np.arange(len(markup_flags)), best_indices) & (score > 0)

    def _landmark_around(
        self,
        is_main_container: np.ndarray,
        is_boilerplate: np.ndarray,
        markup_flags: np.ndarray,
    ) -> np.ndarray:
        return self.forest.at_or_below(
            self._innermost(
                self._holding(is_main_container)
                & ((markup_flags & LANDMARK) > 0)
                & ~is_boilerplate
            )
        )

    def _near(self, is_main_container: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Return a mask of the smallest subtree that contains both the main container and a node in ``mask``."""
        return self.forest.at_or_below(
            self._innermost(self._holding(is_main_container) & self._holding(mask))
        )
