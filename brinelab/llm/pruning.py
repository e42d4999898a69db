"""Prune boilerplate subtrees from a page using node statistics from the site style tree."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

# Each additional style of a node scales its children's weight by this factor; the rest goes to its presentation score.
ATTENUATION = 0.9
# Minimum number of pages needed for template statistics to override the markup.
MIN_PAGES = 8
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6 dt caption figcaption summary".split())
TABLE_TAGS = frozenset("table thead tbody tfoot tr td th".split())


@dataclass
class Subtree:
    """Statistics for a node and its descendants on one page. ``worth`` is the importance-weighted character count."""

    chars: int
    n_blocks: int
    information: float
    presentation: float
    repetition: float
    titled: bool
    worth: float
    importance: float = 0.0


def score_subtrees(nodes: list[dict]) -> list[Subtree]:
    """Aggregate node statistics bottom-up into subtree scores. Parents must precede their children in ``nodes``."""
    stat_names = (
        "chars",
        "n_blocks",
        "information",
        "presentation",
        "repetition",
        "titled",
    )
    subtrees = [
        Subtree(*(node[name] for name in stat_names), node["content"] * node["chars"])
        for node in nodes
    ]
    for node, subtree in zip(nodes[:0:-1], subtrees[:0:-1]):
        child_weight = ATTENUATION ** node["n_styles"]
        mean_importance = subtree.worth / max(subtree.chars, 1)
        # A large site has few styles relative to its page count, so style entropy may raise a score but never lower it.
        subtree.importance = max(
            mean_importance,
            (1 - child_weight) * node["presentation"] + child_weight * mean_importance,
        )
        parent = subtrees[node["parent"]]
        parent.chars += subtree.chars
        parent.n_blocks += subtree.n_blocks
        parent.worth += subtree.importance * subtree.chars
        parent.information += subtree.information
        parent.presentation = max(parent.presentation, subtree.presentation)
        parent.repetition = max(parent.repetition, subtree.repetition)
        parent.titled |= subtree.titled
    return subtrees


class ScoredPage:
    """The scored nodes of a page, in document order.

    ``top`` is the root of the main content (``story``), and ``trunk`` is the path from the main node through ``top``
    to the page root. If no element delimits the main content, no subtree is considered adjacent to it.
    """

    def __init__(
        self, nodes: list[dict], threshold: float, slot_share: float, trust_markup: bool
    ):
        self.nodes = nodes
        self.threshold = threshold
        self.slot_share = slot_share
        self.trust_markup = trust_markup
        self.branches = score_subtrees(nodes)
        self.tags = [node["kind"].partition(".")[0] for node in nodes]
        main_index = self._main_node()
        self.trunk, content_root = self._way_to_root(main_index), self._story_top(
            main_index
        )
        self.top = main_index if content_root is None else content_root
        self.around_story = (
            set() if content_root is None else set(self._way_to_root(content_root)[1:])
        )
        self.story, self.inside = self.branches[self.top], self._below(
            lambda index: index == self.top
        )
        self.limit = threshold * nodes[main_index]["content"]

    def kept(self) -> list[bool]:
        """Return a mask of the nodes whose text is retained."""
        main_path = set(self.trunk)
        rules = (self._is_template, self._is_slot, self._is_thread, self._is_set_aside)
        pruned = self._below(
            lambda index: index not in main_path and any(rule(index) for rule in rules)
        )
        return [
            not pruned[index]
            and (node["content"] >= self.limit or self._is_attached(index))
            for index, node in enumerate(self.nodes)
        ]

    def _below(self, predicate: Callable[[int], bool]) -> list[bool]:
        """Return a mask of the nodes that match ``predicate`` or have an ancestor that does."""
        mask = []
        for index, node in enumerate(self.nodes):
            mask.append((index > 0 and mask[node["parent"]]) or predicate(index))
        return mask

    def _way_to_root(self, index: int) -> list[int]:
        path = [index]
        while path[-1] > 0:
            path.append(self.nodes[path[-1]]["parent"])
        return path

    def _story_top(self, main_index: int) -> int | None:
        path = self._way_to_root(main_index)
        article_elements, main_elements = (
            [index for index in path if self.tags[index] == tag]
            for tag in ("article", "main")
        )
        return [
            *article_elements,
            *(index for index in path if self.branches[index].titled),
            *main_elements,
            None,
        ][0]

    def _main_node(self) -> int:
        """Return the index of the most informative node, preferring an article to a higher-scoring comment after it."""
        nodes = self.nodes
        indices = range(len(self.nodes))
        excluded = self._below(
            lambda index: self.trust_markup and nodes[index]["no_story"]
        )
        in_boilerplate = self._below(
            lambda index: self.trust_markup and nodes[index]["aside"]
        )
        in_article = self._below(lambda index: self.tags[index] == "article")

        def select_best_node(candidates: Iterable[int], default: int = 0) -> int:
            def rank_key(index: int) -> tuple:
                return (
                    not excluded[index],
                    nodes[index]["information"],
                    not in_boilerplate[index],
                    nodes[index]["chars"],
                )

            return max(candidates, key=rank_key, default=default)

        best = select_best_node(indices)
        if in_boilerplate[best]:
            alternative = select_best_node(
                (index for index in indices if not in_boilerplate[index]), best
            )
        elif in_article[best]:
            return best
        else:
            preceding = range(self._story_top(best) or 0, best)
            alternative = select_best_node(
                (
                    index
                    for index in preceding
                    if in_article[index] and not in_boilerplate[index]
                ),
                best,
            )
        is_comment = in_article[alternative] and (
            in_boilerplate[best] or nodes[best]["repetition"] >= self.threshold
        )
        is_comparable = (
            nodes[alternative]["information"]
            >= self.slot_share * nodes[best]["information"]
        )
        return alternative if is_comment or is_comparable else best

    def _is_slight(self, index: int) -> bool:
        return (
            self.branches[index].information < self.slot_share * self.story.information
        )

    def _is_attached(self, index: int) -> bool:
        """Return whether the node is a heading or part of a non-layout table within the main content."""
        tag = self.tags[index]
        parent = self.nodes[index]["parent"]
        is_layout = self.tags[parent] in TABLE_TAGS and parent in self.trunk[1:]
        return self.inside[index] and (
            tag in HEADING_TAGS or (tag in TABLE_TAGS and not is_layout)
        )

    def _is_template(self, index: int) -> bool:
        return self.branches[index].importance < self.limit and not self._is_attached(
            index
        )

    def _is_slot(self, index: int) -> bool:
        subtree = self.branches[index]
        has_main_headline = subtree.titled and not self.story.titled
        has_fixed_layout = (
            subtree.presentation < self.threshold * self.story.presentation
        )
        is_adjacent = self.nodes[index]["parent"] in self.around_story
        return (
            is_adjacent
            and has_fixed_layout
            and self._is_slight(index)
            and not has_main_headline
        )

    def _is_thread(self, index: int) -> bool:
        node = self.nodes[index]
        # A subtree of the same kind continues the main content, as does a list that follows only a headline and lead.
        follows_content = node["parent"] in self.around_story and index > self.top
        is_list = (
            self.branches[index].repetition >= self.threshold
            and self.story.n_blocks > 2
        )
        is_different_kind = node["kind"] != self.nodes[self.top]["kind"]
        return (
            follows_content
            and is_different_kind
            and (is_list or self.tags[self.top] == "article")
        )

    def _is_set_aside(self, index: int) -> bool:
        node = self.nodes[index]
        is_list = self.branches[index].repetition >= self.threshold
        is_substantial = self.inside[index] and not (
            self._is_slight(index) or is_list or node["no_story"]
        )
        return (
            self.trust_markup
            and node["aside"]
            and not (is_substantial and node["n_pages"] >= MIN_PAGES)
        )
