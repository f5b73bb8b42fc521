"""Skip-chain CRF tagger (Sutton and McCallum, 2004): tokenization, feature extraction and graph construction.

Chain edges connect adjacent tokens. Skip edges connect all mentions of a token in a document, ignoring case and
accents, to one hub: the first mention with a cue, or else the first mention. A cue ("Dr. Okoro") is thus one edge
away from the other mentions. Only cue features count as positive evidence of PII, so a document without cues is not
tagged. A token of only lowercase or caseless letters therefore needs a CRF variable only if it follows a cue or
repeats a token that does.
"""

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from placelake.llm.batches import (
    lookup_hashes,
    is_run_start,
    counts_to_offsets,
    segment_ids,
    concat_ranges,
    runs,
)
from placelake.llm.pii.field import ConditionalRandomField, FeatureGraph, fit_crf
from placelake.llm.pii.patterns import KINDS, Span
from placelake.llm.words import mix64, hash_spans

LABELS = ("other", "name", "phone", "account", "secret")

# Character class bit flags. The first three form tokens; the rest form the gaps between tokens.
_LOWER, _UPPER, _DIGIT, _SPACE, _STOP, _BREAK, _ASSIGN, _JOIN, _MARK = (
    1 << bit for bit in range(9)
)
_PUNCTUATION_CLASSES = {".!?": _STOP, "\n\r": _BREAK, ":=": _ASSIGN, "-_'/()’": _JOIN}
_LENGTH_BINS = (2, 3, 4, 5, 7, 12, 20)
_N_SHAPES = 16 * (len(_LENGTH_BINS) + 1)
_N_GAPS = 64
_N_EDGE_KINDS = 4
_CLOSE, _APART, _SAME, _SIMILAR = range(_N_EDGE_KINDS)
_MIN_MENTION_LENGTH = 3
_CUE_WORDS = 3
_MIN_CUE_COUNT = 8
_MIN_WORD_COUNT = 12


@dataclass(frozen=True)
class Alphabet:
    """Lookup tables from each Basic Multilingual Plane character to its class and its lowercase, unaccented form."""

    classes: np.ndarray
    folded: np.ndarray

    @classmethod
    def of_unicode(cls) -> "Alphabet":
        characters = list(map(chr, range(0x10000)))
        classes = np.array(list(map(_classify_char, characters)), np.uint16)
        for punctuation, char_class in _PUNCTUATION_CLASSES.items():
            classes[list(map(ord, punctuation))] = char_class
        folded = (
            unicodedata.normalize("NFD", c.lower())[0] if c.lower() != c.upper() else c
            for c in characters
        )
        return cls(classes, np.array(list(map(ord, folded)), np.uint16))


def _classify_char(character: str) -> int:
    if character.isalpha() or unicodedata.combining(character):
        return _UPPER if character.isupper() else _LOWER
    return _DIGIT if character.isdigit() else _SPACE if character.isspace() else _MARK


class Tokens:
    """Alphanumeric tokens of a batch of texts, with code point offsets into the newline-joined batch."""

    def __init__(self, texts: Sequence[str], alphabet: Alphabet) -> None:
        code_points = np.frombuffer(
            "\n".join(["", *texts, ""]).encode("utf-32-le"), np.uint32
        ).clip(max=0xFFFF)
        classes = alphabet.classes.take(code_points)
        self.origins = 1 + counts_to_offsets([len(text) + 1 for text in texts])
        self.start, self.end = runs(classes < _SPACE)
        self.row = segment_ids(np.diff(np.searchsorted(self.start, self.origins)))
        self.hashes = hash_spans(
            alphabet.folded.take(code_points), self.start, self.end
        )
        class_masks = np.bitwise_or.reduceat(
            classes, np.append(0, np.column_stack([self.start, self.end]))
        )
        self.holds = class_masks[1::2]
        self.gaps = class_masks[0::2]
        shape_bits = self.holds | (classes[self.start] == _UPPER) << 3
        self.shape = shape_bits + 16 * np.searchsorted(
            _LENGTH_BINS, self.end - self.start, "right"
        )

    def variables(self, words: np.ndarray, cues: np.ndarray) -> np.ndarray:
        """Return the indices of the tokens that need a CRF variable.

        These are tokens with an uppercase letter or a digit, tokens introduced by a cue, and their other mentions.
        A cued span extends over tokens with an uppercase letter or a digit, and from a lowercase token that is not
        in the ``words`` vocabulary to the next token.
        """
        indices = np.arange(len(self.start))
        is_lowercase = self.holds == _LOWER
        after_cue = np.any(
            [lookup_hashes(context, cues) >= 0 for context in self.contexts(indices)],
            axis=0,
        )
        after_rare = np.roll(is_lowercase & (lookup_hashes(self.hashes, words) < 0), 1)
        is_cued = _propagate_run_flags(
            after_cue, self.follows_closely(indices) & (~is_lowercase | after_rare)
        )
        keys = self.hashes + mix64(self.row)
        is_long = self.end - self.start >= _MIN_MENTION_LENGTH
        return np.flatnonzero(
            ~is_lowercase
            | is_cued
            | (lookup_hashes(keys, np.unique(keys[is_cued & is_long])) >= 0)
        )

    def contexts(self, indices: np.ndarray) -> np.ndarray:
        """Hash the 1-, 2- and 3-gram preceding each given token, along with any sentence end directly before it."""
        hashes = [(self.gaps[indices] & _STOP).astype(np.uint64)]
        for distance in range(1, _CUE_WORDS + 1):
            previous = (indices - distance).clip(min=0)
            in_same_text = (indices >= distance) & (
                self.row[previous] == self.row[indices]
            )
            hashes.append(mix64(hashes[-1] + self.hashes[previous] * in_same_text))
        return np.array(hashes[1:])

    def marked(
        self, spans: Sequence[Sequence[Span]], kinds: Sequence[str]
    ) -> np.ndarray:
        """Label each token with the index in ``kinds`` of a span that overlaps it, or -1 if there is none."""
        flat = [
            (kinds.index(kind), base + lo, base + hi)
            for base, doc_spans in zip(self.origins, spans)
            for kind, lo, hi in doc_spans
        ]
        kind, start, end = np.array(flat, np.int64).reshape(-1, 3).T
        first = np.searchsorted(self.end, start, "right")
        counts = np.searchsorted(self.start, end) - first
        labels = np.full(len(self.start), -1)
        labels[concat_ranges(first, counts)] = np.repeat(kind, counts)
        return labels

    def follows_closely(self, indices: np.ndarray) -> np.ndarray:
        """Return whether each given token could continue a name or number from the previous token."""
        gap = self.gaps[indices]
        ends_sentence = gap & (_STOP | _SPACE) == _STOP | _SPACE
        is_short_gap = self.start[indices] - self.end[indices - 1] <= 2
        return is_short_gap & ~ends_sentence & (gap & (_BREAK | _ASSIGN | _MARK) == 0)


@dataclass(frozen=True)
class Tagger:
    """Trained PII tagger. ``words`` and ``cues`` are the sorted hashes of the tokens and contexts that have weights."""

    alphabet: Alphabet
    words: np.ndarray
    cues: np.ndarray
    field: ConditionalRandomField

    @classmethod
    def train(
        cls, texts: Sequence[str], entities: Sequence[Sequence[Span]]
    ) -> "Tagger":
        """Train on texts and their annotated PII spans, whose kinds must be in ``LABELS``.

        A context becomes a cue if it occurs often enough and is usually followed by PII, ignoring lowercase non-PII words.
        """
        alphabet = Alphabet.of_unicode()
        tokens = Tokens(texts, alphabet)
        token_labels = tokens.marked(entities, LABELS).clip(min=0)
        nodes = np.flatnonzero((tokens.holds != _LOWER) | (token_labels > 0))
        labels = token_labels[nodes]
        words, word_counts = np.unique(tokens.hashes, return_counts=True)
        contexts, inverse, context_counts = np.unique(
            tokens.contexts(nodes).ravel(), return_inverse=True, return_counts=True
        )
        is_entity_start = (labels > 0) & (
            is_run_start(labels) | ~tokens.follows_closely(nodes) | _is_after_gap(nodes)
        )
        entity_counts = np.bincount(inverse, np.tile(is_entity_start, _CUE_WORDS))
        words = words[word_counts >= _MIN_WORD_COUNT]
        cues = contexts[
            (entity_counts >= _MIN_CUE_COUNT) & (2 * entity_counts > context_counts)
        ]
        nodes = tokens.variables(words, cues)
        graph, is_cue_feature = _build_graph(tokens, nodes, words, cues)
        return cls(
            alphabet,
            words,
            cues,
            fit_crf(
                graph, token_labels[nodes], len(LABELS), is_cue_feature, _N_EDGE_KINDS
            ),
        )

    def tag(
        self,
        texts: Sequence[str],
        known_spans: Sequence[Sequence[Span]],
        min_confidence: float,
    ) -> list[list[Span]]:
        """Predict additional PII spans for each text. Predictions never overlap ``known_spans``."""
        tokens = Tokens(texts, self.alphabet)
        nodes = tokens.variables(self.words, self.cues)
        probs = self.field.marginals(
            _build_graph(tokens, nodes, self.words, self.cues)[0]
        )[1:]
        is_accepted = (probs.max(axis=0) >= min_confidence) & (
            tokens.marked(known_spans, KINDS)[nodes] < 0
        )
        tagged = nodes[is_accepted]
        labels = probs[:, is_accepted].argmax(axis=0) + 1
        is_span_start = (
            _is_after_gap(tagged)
            | is_run_start(labels)
            | ~tokens.follows_closely(tagged)
        )
        spans: list[list[Span]] = [[] for _ in texts]
        for label, first, last in zip(
            labels[is_span_start],
            tagged[is_span_start],
            tagged[np.roll(is_span_start, -1)],
        ):
            row = tokens.row[first]
            offset = tokens.origins[row]
            spans[row].append(
                (
                    LABELS[label],
                    int(tokens.start[first] - offset),
                    int(tokens.end[last] - offset),
                )
            )
        return spans


def _build_graph(
    tokens: Tokens, nodes: np.ndarray, words: np.ndarray, cues: np.ndarray
) -> tuple[FeatureGraph, np.ndarray]:
    """Return the feature graph over ``nodes`` and a mask that flags the cues among all possible features."""
    chain_targets = np.flatnonzero(
        ~_is_after_gap(nodes) & ~is_run_start(tokens.row[nodes])
    )
    is_close = tokens.follows_closely(nodes[chain_targets])
    direct_cues = [
        lookup_hashes(context, cues) + 1 for context in tokens.contexts(nodes)
    ]
    continuations = chain_targets[is_close]
    inherited_cue = np.zeros(len(nodes), np.int64)
    inherited_cue[continuations] = np.max(direct_cues, axis=0)[continuations - 1]
    is_cued = _propagate_run_flags(
        np.any(direct_cues, axis=0),
        np.bincount(continuations, minlength=len(nodes)) > 0,
    )
    hubs, mentions, skip_weights = _build_skip_edges(tokens, nodes, is_cued)
    edge_kinds = [
        np.where(is_close, _CLOSE, _APART),
        np.where(
            tokens.shape[nodes[hubs]] == tokens.shape[nodes[mentions]], _SAME, _SIMILAR
        ),
    ]
    is_repeat = np.bincount(mentions, minlength=len(nodes))
    word_ids = lookup_hashes(tokens.hashes[nodes], words) + 1
    templates = [
        *((cue, np.arange(len(cues) + 1) > 0) for cue in (*direct_cues, inherited_cue)),
        (word_ids, np.zeros(len(words) + 1, bool)),
        ((word_ids > 0) & (tokens.holds[nodes] == _LOWER), np.zeros(2, bool)),
        (2 * tokens.shape[nodes] + is_repeat, np.zeros(2 * _N_SHAPES, bool)),
        (2 * (tokens.gaps[nodes] // _SPACE) + is_repeat, np.zeros(2 * _N_GAPS, bool)),
    ]
    values, is_cue = zip(*templates)
    features = (
        np.array(values, np.int64)
        + counts_to_offsets(list(map(len, is_cue)))[:-1, None]
    )
    edges = np.array(
        [np.append(chain_targets - 1, hubs), np.append(chain_targets, mentions)]
    )
    graph = FeatureGraph(
        features,
        edges,
        np.concatenate(edge_kinds),
        np.append(np.ones(len(chain_targets)), skip_weights),
    )
    return graph, np.concatenate(is_cue)


def _is_after_gap(indices: np.ndarray) -> np.ndarray:
    """Return whether each of the ascending ``indices`` starts a new run of consecutive values."""
    return is_run_start(indices - np.arange(len(indices)))


def _propagate_run_flags(
    is_start: np.ndarray, is_continuation: np.ndarray
) -> np.ndarray:
    """Forward-fill each ``is_start`` flag across the consecutive ``is_continuation`` items that follow it."""
    positions = np.arange(len(is_start))
    return is_start[
        np.maximum.accumulate(np.where(is_start | ~is_continuation, positions, 0))
    ]


def _build_skip_edges(
    tokens: Tokens, nodes: np.ndarray, is_cued: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the skip edges, fewer than one per token, as hub and mention indices into ``nodes`` and edge weights.

    A token's uncued mentions share a total weight of 1 at their hub. Each is weak negative evidence, so without this
    normalization many of them would outweigh a cue.
    """
    candidates = np.flatnonzero(
        tokens.end[nodes] - tokens.start[nodes] >= _MIN_MENTION_LENGTH
    )
    keys = tokens.hashes[nodes[candidates]] + mix64(tokens.row[nodes[candidates]])
    order = np.lexsort((~is_cued[candidates], keys))
    candidates = candidates[order]
    is_hub = is_run_start(keys[order])
    group_ids = np.cumsum(is_hub)[~is_hub] - 1
    mentions = candidates[~is_hub]
    hubs = candidates[is_hub][group_ids]
    is_uncued = ~is_cued[mentions]
    weights = 1 / np.where(is_uncued, np.bincount(group_ids, is_uncued)[group_ids], 1)
    is_nonadjacent = np.abs(nodes[mentions] - nodes[hubs]) > 1
    return hubs[is_nonadjacent], mentions[is_nonadjacent], weights[is_nonadjacent]
