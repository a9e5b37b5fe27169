"""Weak-supervision labeling functions for toxicity, based on lexicons and regular expressions.

A term is a lowercase word, or a stem followed by ``*``, which matches any longer word with that prefix.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shopmill.llm.arrays import to_binary_array, run_boundaries
from shopmill.llm.words import utf8_bytes

STEM_LENGTHS = (3, 4, 5, 6, 7, 8)

# Non-alphanumeric ASCII characters delimit words; non-ASCII punctuation is trimmed from word ends.
_SEPARATORS_TO_SPACE = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)], np.uint8
)
_NON_ASCII_PUNCTUATION = "«»‹›„“”‚‘’¡¿…–— "


@dataclass(frozen=True)
class LexiconLabelingFunction:
    """Flags a text when ``at_least`` or more of its distinct words match the lexicon's terms."""

    name: str
    terms: tuple[str, ...]
    at_least: int = 1

    def __post_init__(self):
        if any(
            term.endswith("*") and len(term) - 1 not in STEM_LENGTHS
            for term in self.terms
        ):
            raise ValueError(
                f"a stem in {self.name} has none of the lengths {STEM_LENGTHS}"
            )


@dataclass(frozen=True)
class RegexLabelingFunction:
    """Flags a text that contains a match for the regular expression (RE2 syntax)."""

    name: str
    expression: str


LabelingFunction = LexiconLabelingFunction | RegexLabelingFunction

# Common English abuse, by category. Other languages and corpus-specific slang are learned from labels.
DEFAULT_LABELING_FUNCTIONS: tuple[LabelingFunction, ...] = (
    LexiconLabelingFunction(
        "stupidity",
        ("cretin", "dumb", "idiot", "idiot*", "imbecile", "moron", "stupid"),
    ),
    LexiconLabelingFunction(
        "mockery", ("buffoon", "clown", "coward", "freak", "jerk", "loser", "pathetic")
    ),
    LexiconLabelingFunction(
        "contempt",
        ("garbage", "lowlife", "scum", "scumbag", "trash", "vermin", "worthless"),
    ),
    LexiconLabelingFunction(
        "disgust", ("disgusting", "filthy", "hideous", "repulsive", "revolting", "vile")
    ),
    LexiconLabelingFunction(
        "profanity",
        ("asshole", "bastard", "bitch", "bullshit", "fuck", "fuck*", "shit"),
    ),
    RegexLabelingFunction(
        "name calling", r"(?i)\byou(?:'re| are) (?:such|nothing but|just) an? "
    ),
    RegexLabelingFunction(
        "threat", r"(?i)\bi(?:'ll| will|'m going to) (?:beat|destroy|hurt|kill) you\b"
    ),
    RegexLabelingFunction(
        "dismissal", r"(?i)\b(?:drop dead|go to hell|kill yourself|screw you|shut up)\b"
    ),
    RegexLabelingFunction(
        "disguise",
        r"(?i)\b(?:f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|1d[i1][o0]t|m0r[o0]n|stup1d)",
    ),
)


@dataclass(frozen=True)
class TermMatches:
    """Parallel index arrays with one entry per distinct (text, word, term) match."""

    texts: int
    text: np.ndarray
    word: np.ndarray
    term: np.ndarray

    def words_per_text(self, term_mask: np.ndarray | None = None) -> np.ndarray:
        """Count the distinct matching words per text, optionally only for terms in ``term_mask``."""
        packed_pairs = self.text << 32 | self.word
        packed_pairs = (
            packed_pairs if term_mask is None else packed_pairs[term_mask[self.term]]
        )
        return np.bincount(_count_distinct_pairs(packed_pairs)[0], minlength=self.texts)

    def words_per_term(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text id, term id and distinct matching word count of each (text, term) pair."""
        return _count_distinct_pairs(self.text << 32 | self.term)


class TermIndex:
    """Term lookup over a batch of texts, dictionary-encoded so each distinct word is processed once."""

    def __init__(self, texts: pa.Array):
        content, offsets = utf8_bytes(texts)
        space_delimited = to_binary_array(_SEPARATORS_TO_SPACE[content], offsets).view(
            pa.string()
        )
        token_lists = pc.ascii_split_whitespace(space_delimited)
        raw_tokens = token_lists.flatten().dictionary_encode()
        trimmed = pc.utf8_trim(raw_tokens.dictionary, _NON_ASCII_PUNCTUATION)
        words = pc.utf8_lower(trimmed).dictionary_encode()
        self.texts = texts
        self.lengths = token_lists.value_lengths().to_numpy()
        self._words = words.dictionary
        self._word_at = words.indices.to_numpy()[raw_tokens.indices.to_numpy()]
        self._text_at = pc.list_parent_indices(token_lists).to_numpy()

    def find(self, terms: Sequence[str]) -> TermMatches:
        """Return the matches for the given terms, which must be distinct."""
        terms = pa.array(terms, pa.string())
        prefixes = [
            pc.utf8_slice_codeunits(strings, 0, min(STEM_LENGTHS))
            for strings in (self._words, terms)
        ]
        is_candidate = pc.is_in(*prefixes).to_numpy(zero_copy_only=False)
        text_ids, word_ids = self._uses(is_candidate)
        forms = _iter_words_and_stems(self._words.filter(is_candidate))
        term_ids = np.stack(
            [pc.index_in(form, terms).fill_null(-1).to_numpy() for form in forms]
        )
        term_ids = term_ids[:, np.cumsum(is_candidate)[word_ids] - 1]
        form_idx, pair_idx = np.nonzero(term_ids >= 0)
        return TermMatches(
            len(self.texts),
            text_ids[pair_idx],
            word_ids[pair_idx],
            term_ids[form_idx, pair_idx],
        )

    def list_all(self) -> Iterator[tuple[pa.Array, TermMatches]]:
        """Yield the vocabulary and its matches, first for whole words and then for each stem length."""
        text_ids, word_ids = self._uses(np.ones(len(self._words), bool))
        for form in _iter_words_and_stems(self._words):
            terms = form.dictionary_encode()
            term_ids = terms.indices.fill_null(-1).to_numpy()[word_ids]
            valid = term_ids >= 0
            yield terms.dictionary, TermMatches(
                len(self.texts), text_ids[valid], word_ids[valid], term_ids[valid]
            )

    def _uses(self, word_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (text id, word id) pairs for the words selected by ``word_mask``."""
        positions = np.flatnonzero(word_mask[self._word_at])
        return _count_distinct_pairs(
            self._text_at[positions] << 32 | self._word_at[positions]
        )[:2]


def apply_labeling_functions(
    labeling_functions: Sequence[LabelingFunction], term_index: TermIndex
) -> np.ndarray:
    """Return a boolean vote matrix with one row per text and one column per labeling function."""
    votes = np.zeros((len(term_index.texts), len(labeling_functions)), bool)
    lexicon_terms = get_lexicon_terms(labeling_functions)
    matches = term_index.find(lexicon_terms)
    for column, lf in enumerate(labeling_functions):
        if isinstance(lf, LexiconLabelingFunction):
            match_counts = matches.words_per_text(np.isin(lexicon_terms, lf.terms))
            votes[:, column] = match_counts >= lf.at_least
        else:
            has_match = pc.match_substring_regex(
                term_index.texts, lf.expression
            ).fill_null(False)
            votes[:, column] = has_match.to_numpy(zero_copy_only=False)
    return votes


def get_lexicon_terms(
    labeling_functions: Sequence[LabelingFunction],
) -> tuple[str, ...]:
    lexicons = [
        lf for lf in labeling_functions if isinstance(lf, LexiconLabelingFunction)
    ]
    return tuple(sorted({term for lexicon in lexicons for term in lexicon.terms}))


def _iter_words_and_stems(words: pa.Array) -> Iterator[pa.Array]:
    """Yield the words, then their stems of each length, with nulls where a word is too short."""
    lengths = pc.utf8_length(words)
    yield pc.if_else(pc.greater(lengths, 0), words, None)
    for length in STEM_LENGTHS:
        stems = pc.utf8_replace_slice(words, length, np.iinfo(np.int32).max, "*")
        yield pc.if_else(pc.greater(lengths, length), stems, None)


def _count_distinct_pairs(
    packed: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the high 32 bits, low 32 bits and occurrence count of each distinct packed value."""
    packed = np.sort(packed)
    bounds = run_boundaries(packed)
    distinct = packed[bounds[:-1]]
    return distinct >> 32, distinct & 0xFFFFFFFF, np.diff(bounds)
