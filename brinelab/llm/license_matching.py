"""TF-IDF cosine similarity between licence templates and the passages and sliding windows of a text.

Document frequencies come from the templates, since they are the collection being searched. The result for a text is
therefore independent of the rest of the corpus.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from itertools import chain, groupby
from typing import NamedTuple

import numpy as np

from brinelab.llm.license_templates import PROPRIETARY, LicenseTemplate

# A term is a word or a version number. Years are excluded because they don't help identify a licence.
TERM_PATTERN = re.compile(r"(?<![^\W_])(?!(?:19|20)\d\d\b)[^\W_]+(?:\.\d+)?")
SENTENCE_BREAK = re.compile(r"\n|(?<=[.!?;])\s")
PARAGRAPH_BREAK = re.compile(r"\n(?:[^\w\n]|_)*+\n")
COMMENT_BREAK = re.compile(r"(?m)^(?![ \t]*+(?:[#;%*]|//|/\*|--)).*\n?")
# A single rare term can dominate a short template's similarity: the German "Mit." scores highly against "MIT License".
MIN_SHARED_TERMS = 3
ROUNDING_TOLERANCE = 1e-6
# Matches a clause that negates a licence, such as "not available under the MIT License".
NEGATION_PATTERN = re.compile(
    r"(?i)(?:\b(?:not|never|no longer|neither|nor)|n['’]t)(?: \w+){0,2} under\b(?:(?! but )[^,;.\n])*"
)
# Templates with fewer terms than this are treated as licence names. Within other text, a name is a notice only if a
# cue word appears in or just before it. Otherwise it is a mention, which counts only in the text's header.
NAME_TERMS = 12
CUES, CUE_REACH = ("under", "spdx"), 5
HEADER_TERMS = 50
MENTION, RESERVATION, NOTICE = range(3)

# For each span, sums weight * tf_func(count) over its distinct terms, where count is the term's frequency in the span.
SpanAggregator = Callable[[np.ndarray, Callable[[np.ndarray], np.ndarray]], np.ndarray]


class LicenseMatch(NamedTuple):
    """A match with its cosine ``similarity`` and ``evidence``, the scalar projection of the span onto the template.

    Matches sort by strength, primarily by ``standing``: a notice outranks a reservation of rights, then a mention.
    """

    standing: int
    evidence: float
    license: str
    is_passage: bool
    similarity: float


def extract_terms(text: str) -> list[str]:
    """Tokenize a text into lowercase terms, preserving order and normalising the spelling of "license"."""
    return TERM_PATTERN.findall(text.lower().replace("licenc", "licens"))


def _sublinear_tf(counts: np.ndarray) -> np.ndarray:
    return np.sign(counts) + np.log(np.maximum(counts, 1))


def _make_passage_aggregator(text: str, vocab: dict[str, int]) -> SpanAggregator:
    """Build an aggregator over each sentence, paragraph and comment block, as well as the full text."""
    spans = chain(
        [text],
        SENTENCE_BREAK.split(text),
        PARAGRAPH_BREAK.split(text),
        COMMENT_BREAK.split(text),
    )
    keys = (
        i * len(vocab) + vocab[term]
        for i, span in enumerate(dict.fromkeys(spans))
        for term in extract_terms(span)
    )
    unique_keys, counts = np.unique(np.fromiter(keys, np.int64), return_counts=True)
    span_ids, term_ids = np.divmod(unique_keys, len(vocab))
    return lambda weights, tf_func: np.bincount(
        span_ids, weights[term_ids] * tf_func(counts)
    )


def _make_window_aggregator(term_ids: np.ndarray, width: int) -> SpanAggregator:
    """Build an aggregator over sliding windows of ``width`` terms, updating a running sum as terms enter and leave."""
    order = np.argsort(term_ids, kind="stable")
    keys = term_ids[order] * 2 * len(term_ids) + order
    ranks = np.arange(len(term_ids))
    counts_before = np.empty_like(order)
    counts_after = np.empty_like(order)
    counts_before[order] = ranks - np.searchsorted(keys, keys - width + 1)
    counts_after[order] = np.searchsorted(keys, keys + width) - ranks - 1

    def aggregate(
        weights: np.ndarray, tf_func: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        token_weights = weights[term_ids]
        tf_deltas = np.diff(tf_func(np.arange(width + 1)))
        deltas = token_weights * tf_deltas[counts_before]
        deltas[width:] -= (token_weights * tf_deltas[counts_after])[:-width]
        return np.cumsum(deltas)[width - 1 :]

    return aggregate


def _rank_name_contexts(terms: list[str], width: int) -> np.ndarray:
    """Rank a licence name in each window of ``width`` terms as a notice, a mention, or neither (``MENTION - 1``)."""
    starts = np.arange(len(terms) - width + 1)
    cue_counts = np.cumsum([0, *(term in CUES for term in terms)])
    has_cue = cue_counts[starts + width] > cue_counts[np.maximum(starts - CUE_REACH, 0)]
    return np.select([has_cue, starts < HEADER_TERMS], [NOTICE, MENTION], MENTION - 1)


class TemplateIndex:
    """TF-IDF index of licence templates.

    ``unit`` holds one L2-normalised column per template, with a row per term and a last row for out-of-vocabulary terms.
    """

    def __init__(self, templates: Sequence[tuple]):
        self.templates = [LicenseTemplate(*template) for template in templates]
        self.names = [set(extract_terms(template.name)) for template in self.templates]
        template_terms = [
            extract_terms(template.wording) for template in self.templates
        ]
        self.lengths = [len(terms) for terms in template_terms]
        self.rows = {
            term: row for row, term in enumerate(dict.fromkeys(chain(*template_terms)))
        }
        counts = np.zeros((len(self.rows) + 1, len(template_terms)))
        for template_id, terms in enumerate(template_terms):
            np.add.at(counts[:, template_id], [self.rows[term] for term in terms], 1)
        # Out-of-vocabulary terms get the maximum IDF and only increase the norm of a span's vector.
        self.idf = 1 + np.log(
            (1 + len(template_terms)) / (1 + np.count_nonzero(counts, axis=1))
        )
        weights = _sublinear_tf(counts) * self.idf[:, None]
        self.unit = weights / np.maximum(np.linalg.norm(weights, axis=0), 1)
        self.fewest_shared = np.clip(
            np.count_nonzero(counts, axis=0), 1, MIN_SHARED_TERMS
        )

    def reachable(self, terms: list[str], threshold: float) -> np.ndarray:
        """Return the indices of all candidate templates that a span of these terms could match.

        Similarity is bounded by the norm of a template's unit vector restricted to the terms present (Cauchy-Schwarz).
        """
        weights = self.unit[[self.rows[term] for term in self.rows.keys() & terms]]
        upper_bounds = np.sqrt(np.einsum("ij,ij->j", weights, weights))
        candidates = np.flatnonzero(upper_bounds >= threshold - ROUNDING_TOLERANCE)
        return candidates[
            np.count_nonzero(weights[:, candidates], axis=0)
            >= self.fewest_shared[candidates]
        ]

    def matches(
        self, text: str, candidates: Sequence[int], threshold: float
    ) -> Iterator[LicenseMatch]:
        """Yield the best passage match and best template-length window match, if any, for each candidate template."""
        terms = extract_terms(text)
        vocab = {term: term_id for term_id, term in enumerate(dict.fromkeys(terms))}
        term_ids = np.array([vocab[t] for t in terms])
        rows = np.array([self.rows.get(t, -1) for t in vocab])
        idf = self.idf[rows]

        def score_spans(
            aggregate: SpanAggregator, indices: Sequence[int], is_passage: bool
        ) -> Iterator[LicenseMatch]:
            norms = np.sqrt(
                np.maximum(
                    aggregate(idf**2, lambda counts: _sublinear_tf(counts) ** 2), 1
                )
            )
            for idx in indices:
                unit, spdx, name_terms = (
                    self.unit[rows, idx],
                    self.templates[idx].license,
                    self.names[idx],
                )
                evidence = aggregate(idf * unit, _sublinear_tf)
                similarity = np.minimum(evidence / norms, 1).round(9)
                mask = (similarity >= threshold) & (
                    aggregate(unit > 0, np.sign) >= self.fewest_shared[idx]
                )
                if mask.any() and not is_passage:
                    in_name = np.isin(
                        np.arange(len(vocab)), [vocab[term] for term in name_terms]
                    )
                    mask &= aggregate(in_name, np.sign) == len(name_terms)
                if not mask.any():
                    continue
                ranks = np.full(
                    len(mask), RESERVATION if spdx == PROPRIETARY else NOTICE
                )
                if (
                    not is_passage
                    and spdx != PROPRIETARY
                    and self.lengths[idx] < NAME_TERMS
                ):
                    ranks = _rank_name_contexts(terms, get_window_width(idx))
                scores = zip(
                    ranks[mask].tolist(),
                    evidence[mask].round(6).tolist(),
                    similarity[mask].tolist(),
                )
                best_rank, best_evidence, best_similarity = max(scores)
                if best_rank >= MENTION:
                    yield LicenseMatch(
                        best_rank, best_evidence, spdx, is_passage, best_similarity
                    )

        def get_window_width(idx: int) -> int:
            return min(self.lengths[idx], len(terms))

        yield from score_spans(_make_passage_aggregator(text, vocab), candidates, True)
        window_candidates = sorted(
            (idx for idx in candidates if self.names[idx] <= vocab.keys()),
            key=get_window_width,
        )
        for width, group in groupby(window_candidates, get_window_width):
            yield from score_spans(
                _make_window_aggregator(term_ids, width), list(group), False
            )

    def strongest(self, text: str, threshold: float) -> LicenseMatch | None:
        """Return the best match in a text, or None, ignoring clauses that negate a licence."""
        candidates = self.reachable(extract_terms(text), threshold)
        return (
            max(
                self.matches(NEGATION_PATTERN.sub(" not", text), candidates, threshold),
                default=None,
            )
            if len(candidates)
            else None
        )
