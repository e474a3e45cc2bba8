"""Token graph for PII tagging: the tokens, features and edges of a batch of texts.

A token is an alphanumeric run that may contain single joiner characters. Every token is a node, regardless of case or
script. The word lists below only supply features, so the CRF can learn any label for any token.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from functools import cache

import numpy as np

from holdfast.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    run_starts,
    mix64,
)
from holdfast.llm.pii_patterns import PATTERN_KINDS, Span, find_formatted_spans
from holdfast.llm.skip_chain import Graph
from holdfast.llm.texts import to_code_points, translate

LABELS = ("outside", *PATTERN_KINDS, "name", "secret")

# Cue words that typically precede PII, in English, German, French and Spanish. Matching ignores case and joiners.
CUES = {
    "title": (
        "Mr",
        "Mrs",
        "Ms",
        "Dr",
        "Prof",
        "Herr",
        "Frau",
        "Monsieur",
        "Madame",
        "Mme",
        "Señor",
        "Señora",
    ),
    "greeting": ("Dear", "Hello", "Regards", "Sincerely", "Hallo", "Bonjour", "Hola"),
    "name": (
        "name",
        "surname",
        "signed",
        "author",
        "Vorname",
        "Nachname",
        "prénom",
        "nombre",
        "apellido",
    ),
    "phone": (
        "phone",
        "telephone",
        "tel",
        "mobile",
        "fax",
        "call",
        "Telefon",
        "téléphone",
        "teléfono",
    ),
    "secret": (
        "password",
        "passwd",
        "token",
        "secret",
        "api_key",
        "access_key",
        "secret_key",
        "Passwort",
    ),
}

# Surname particles, words that link a cue to its value, and common words that often follow cues.
PARTICLES = tuple(
    "van von der den ter ten zu de del della di da dos du la le al el bin ibn".split()
)
LINKING_WORDS = tuple("is was by ist lautet est par es por".split())
COMMON_WORDS = tuple(
    """a an the this that these those and or but so if as than then not no of in on at to for from with about into
    i me my you your he him his she her it its we us our they them their who which what when where there here all
    are were be been has have had do does did will would can could may must should also now again still only too s
    said says wrote asked came left called world everyone team sir madam friend friends customer
    required optional missing empty valid invalid expired wrong incorrect set used stored sent true false null none
    die das dem des ein eine und oder nicht mit für auf im ich sie er wir hat war sind wird sagte
    les un une et ou ne pas à au aux en dans pour avec sur je il elle nous vous qui que sont dit
    los las una y o con para se su lo son ha dijo""".split()
)

# Word list IDs start at 1, with the cue lists first. Unlisted words have ID 0.
_WORD_LISTS = (*CUES.values(), PARTICLES, LINKING_WORDS, COMMON_WORDS)
_TITLE = 1
_GREETING = 2
_PARTICLE = len(CUES) + 1
_LINK = len(CUES) + 2

# Offsets added to a cue ID if the cue is two words back, inherited from a token of the same kind, or possibly prose.
_FARTHER = len(CUES)
_INHERITED = 2 * len(CUES)
_LOOSE = 4 * len(CUES)

_LOWER = 1
_UPPER = 2
_DIGIT = 4
_CASELESS = 8
_AT = 16
_JOINER = 32
_ALPHANUMERIC = _LOWER | _UPPER | _DIGIT | _CASELESS

# A token's kind is the bitmask of its alphanumeric classes. Unquoted lowercase listed words use two reserved kinds.
_LISTED_KIND = 0
_PARTICLE_KIND = _ALPHANUMERIC + 1
_KINDS = _ALPHANUMERIC + 2

# Groups of separator characters between tokens, one bit each. Spaces set no bit; all other characters share the next.
_GAPS = (".", ":=", "\"'", "()+", ",", "\n")
_CHAIN_BREAK_MASK = ~(1 << _GAPS.index("()+"))
_STOP, _ASSIGNS, _QUOTE = (1 << _GAPS.index(chars) for chars in (".", ":=", "\"'"))

_LENGTH_BINS = (2, 3, 4, 6, 8, 12, 20)
_DIGIT_COUNT_BINS = (1, 3, 4, 5, 7, 8, 13)

_TEMPLATES, _TEMPLATE_SIZE = 13, 4096
N_FEATURES = _TEMPLATES * _TEMPLATE_SIZE


class Tokens:
    """The tokens of a batch of texts. `starts` and `ends` are code point offsets within each token's text."""

    def __init__(self, texts: Sequence[str]):
        code_points, text_offsets = to_code_points(texts, "\n")
        classes = translate(code_points, _classify_char, np.uint16)
        is_alnum = classes & _ALPHANUMERIC > 0
        in_token = is_alnum.copy()
        in_token[1:-1] |= (
            (classes[1:-1] & (_AT | _JOINER) > 0) & is_alnum[:-2] & is_alnum[2:]
        )
        bounds = np.flatnonzero(in_token[1:] != in_token[:-1]) + 1
        run_classes = np.bitwise_or.reduceat(classes, np.append(0, bounds))
        self.classes = run_classes[1::2] & 0xFF
        self.gaps = run_classes[::2] >> 8
        self.has_point = run_classes[1::2] >> 8 & _STOP > 0
        self.is_quoted = (
            classes[bounds[::2] - 1] & classes[bounds[1::2]]
        ) >> 8 & _QUOTE > 0
        self.text_no = segment_ids(np.diff(np.searchsorted(bounds[::2], text_offsets)))
        self.starts, self.ends = (
            bounds[::2] - text_offsets[self.text_no],
            bounds[1::2] - text_offsets[self.text_no],
        )
        self._points = code_points
        self._firsts = bounds[::2]

    def describe(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's hash, which ignores case and joiners, and its digit count."""
        folded = translate(self._points, _fold_case, np.uint32)
        sizes = np.add.reduceat(folded > 0, self._firsts, dtype=np.int64)
        folded = folded[folded > 0]
        starts = sizes_to_offsets(sizes)[:-1]
        powers = np.cumprod(np.full(sizes.max(initial=0), GOLDEN_RATIO_64))[
            concat_ranges(np.zeros_like(sizes), sizes)
        ]
        is_digit = (folded >= ord("0")) & (folded <= ord("9"))
        return np.add.reduceat(folded * powers, starts), np.add.reduceat(
            is_digit, starts, dtype=np.int64
        )


class TokenGraph:
    """Builds the CRF `graph` from texts and their regex matches (`patterns`), and maps between labels and spans."""

    def __init__(self, texts: Sequence[str], patterns: Sequence[Sequence[Span]]):
        self._size = len(texts)
        self._tokens = tokens = Tokens(texts)
        self._text_no = tokens.text_no
        self._starts = tokens.starts
        self._ends = tokens.ends
        self._opens_text = np.diff(tokens.text_no, prepend=-1) > 0
        self._follows = tokens.gaps[:-1].astype(int) & _CHAIN_BREAK_MASK == 0
        chain_edges = np.flatnonzero(self._follows) - np.array([[1], [0]])
        hashes, digit_counts = tokens.describe()
        lookup_idx = np.searchsorted(_LISTED_SPELLINGS, hashes).clip(
            max=len(_LISTED_SPELLINGS) - 1
        )
        list_id = _LIST_NUMBERS[lookup_idx] * (_LISTED_SPELLINGS[lookup_idx] == hashes)
        kind = tokens.classes.astype(int) & _ALPHANUMERIC
        kind[(list_id > 0) & (kind == _LOWER) & ~tokens.is_quoted] = _LISTED_KIND
        is_particle = (
            (list_id == _PARTICLE) & (kind == _LISTED_KIND) & np.roll(self._follows, -1)
        )
        kind[is_particle] = _PARTICLE_KIND
        # Key each particle by the word after it, so "de Vries" links to other mentions of "de Vries", not every "de".
        heads = np.flatnonzero(~is_particle)
        head_idx = sizes_to_offsets(~is_particle)[:-1]
        mention_keys = np.where(kind == _LISTED_KIND, ~hashes, hashes)
        mention_keys[is_particle] += mix64(hashes[heads[head_idx[is_particle]]])
        mentions = _Mentions(mention_keys + self._text_no.astype(np.uint64))
        cue_code = self._leads(heads, list_id[heads], kind[heads])[head_idx]
        pattern_labels = self.labels_of(
            [
                [*text_spans, *find_formatted_spans(text)]
                for text, text_spans in zip(texts, patterns)
            ]
        )
        self.graph = Graph(
            self._features(
                list_id, kind, cue_code, digit_counts, pattern_labels, mentions
            ),
            chain_edges,
            mentions.links,
        )

    def labels_of(self, spans: Sequence[Sequence[Span]]) -> np.ndarray:
        """Label each node with the kind of the first span in its text that overlaps it."""
        labels = np.zeros(len(self._starts), np.int64)
        bounds = np.searchsorted(self._text_no, np.arange(self._size + 1))
        for text_spans, low, high in zip(spans, bounds, bounds[1:]):
            for kind, start, end in reversed(text_spans):
                first = low + np.searchsorted(self._ends[low:high], start, "right")
                labels[first : low + np.searchsorted(self._starts[low:high], end)] = (
                    LABELS.index(kind)
                )
        return labels

    def spans_of(self, labels: np.ndarray) -> list[list[Span]]:
        """Merge adjacent nodes with the same label into spans for each text, skipping the `outside` label."""
        first_nodes = np.flatnonzero(~self._follows | (labels != np.roll(labels, 1)))
        last_nodes = np.append(first_nodes, len(labels))[1:] - 1
        spans = [[] for _ in range(self._size)]
        for first, last in zip(
            first_nodes[labels[first_nodes] > 0], last_nodes[labels[first_nodes] > 0]
        ):
            span = Span(
                LABELS[labels[first]], int(self._starts[first]), int(self._ends[last])
            )
            spans[self._text_no[first]].append(span)
        return spans

    def _features(
        self,
        list_id: np.ndarray,
        kind: np.ndarray,
        cue_code: np.ndarray,
        digit_counts: np.ndarray,
        pattern_labels: np.ndarray,
        mentions: _Mentions,
    ) -> np.ndarray:
        shape = self._tokens.classes.astype(int)
        gaps = self._tokens.gaps.astype(int)
        has_previous = ~self._opens_text
        has_next = ~np.roll(self._opens_text, -1)
        length_bin = _bucketize(self._ends - self._starts, _LENGTH_BINS)
        is_plain = _is_plain_word(kind)
        numeric_shape = (
            _bucketize(digit_counts, _DIGIT_COUNT_BINS) * 2 + self._tokens.has_point
        )
        gap = gaps[:-1] * has_previous
        cue = np.roll(list_id * (list_id <= len(CUES)), 1) * has_previous
        shared_cue = mentions.lowest_positive(
            (cue_code * 2 + is_plain) * (cue_code > 0)
        )
        templates = [
            shape * 8 + length_bin,
            shape * 16 + numeric_shape,
            (kind * 16 + numeric_shape) * 8 + pattern_labels,
            gap * _KINDS + kind,
            gaps[1:] * has_next * _KINDS + kind,
            np.roll(shape, 1) * has_previous * 64 + shape,
            np.roll(shape, -1) * has_next * 64 + shape,
            (cue_code * 8 + length_bin) * _KINDS + kind,
            cue_code * _KINDS + kind,
            ((cue * 128 + gap) * 2 + is_plain) * ((cue > 0) & (cue_code > 0)),
            # These three features are shared across a token's mentions, so the strongest evidence applies to all.
            shared_cue * _KINDS + kind,
            shared_cue // 2,
            mentions.lowest_positive(np.where(digit_counts >= 7, pattern_labels, 0)) * 8
            + pattern_labels,
        ]
        return np.array(templates) + _TEMPLATE_SIZE * np.arange(_TEMPLATES)[:, None]

    def _leads(
        self, heads: np.ndarray, list_id: np.ndarray, kind: np.ndarray
    ) -> np.ndarray:
        """Encode the preceding cue and its relation to each of the `heads` (non-particle tokens), or 0 if none."""
        starts = np.append(0, heads + 1)[:-1]
        has_previous = ~self._opens_text[starts]
        gap = self._tokens.gaps[starts]
        is_plain = _is_plain_word(kind)
        prev_list_id = np.roll(list_id, 1) * has_previous
        cue = prev_list_id * (prev_list_id <= len(CUES))
        distant_cue = (
            np.roll(cue, 1)
            * has_previous
            * (~is_plain | (prev_list_id == _LINK) & (gap & _STOP == 0))
        )
        # Cues are weak when no punctuation or capital signals a value, as in "password reset" or "Name der Datei".
        is_delimited = (gap & _ASSIGNS > 0) | self._tokens.is_quoted[heads]
        is_strong = (cue == _TITLE) | (gap & _STOP == 0) & (
            (cue == _GREETING) | is_delimited
        )
        is_weak = ~is_strong & (is_plain | (starts < heads))
        cue_code = np.where(
            cue > 0,
            cue + _LOOSE * is_weak,
            (distant_cue + _FARTHER) * (distant_cue > 0),
        ) * (kind != _LISTED_KIND)
        # Propagate a cue along tokens of the same kind, e.g. from first name to surname. Capitalisation marks the end
        # of the chain. Without it the cue would spread through the sentence, so it propagates by only one token.
        continues_chain = (
            self._follows[starts] & (kind == np.roll(kind, 1)) & (cue == 0)
        )
        positions = np.arange(len(heads))
        chain_start = np.maximum.accumulate(positions * ~continues_chain)
        inherited = cue_code[chain_start] * (
            continues_chain
            & ((kind == _UPPER | _LOWER) | (chain_start == positions - 1))
        )
        return np.where(
            (inherited > 0) & (inherited <= _INHERITED),
            inherited + _INHERITED,
            cue_code,
        )


class _Mentions:
    """Nodes grouped by text and token hash. `links` connects consecutive mentions in a group rather than all pairs."""

    def __init__(self, mention_keys: np.ndarray):
        self._order = np.argsort(mention_keys, kind="stable")
        sorted_keys = mention_keys[self._order]
        self._firsts = run_starts(sorted_keys)
        self.links = self._order[
            np.flatnonzero(sorted_keys[1:] == sorted_keys[:-1]) + np.array([[0], [1]])
        ]

    def lowest_positive(self, values: np.ndarray) -> np.ndarray:
        """Return the minimum positive value in each node's group, or 0 if there is none."""
        group_min = (
            np.minimum.reduceat(
                np.where(values > 0, values, 256)[self._order], self._firsts
            )
            % 256
        )
        result = np.empty_like(values)
        result[self._order] = np.repeat(
            group_min, np.diff(self._firsts, append=len(values))
        )
        return result


def has_cue(texts: Sequence[str]) -> np.ndarray:
    """Return whether each text contains a PII cue word."""
    tokens = Tokens(texts)
    hashes, _ = tokens.describe()
    is_cue = np.isin(hashes, _LISTED_SPELLINGS[_LIST_NUMBERS <= len(CUES)])
    return np.bincount(tokens.text_no[is_cue], minlength=len(texts)) > 0


def _is_plain_word(kind: np.ndarray) -> np.ndarray:
    """Return whether each token is an unlisted word that is entirely lowercase or entirely caseless."""
    return (kind == _LOWER) | (kind == _CASELESS)


def _bucketize(values: np.ndarray, bin_edges: tuple[int, ...]) -> np.ndarray:
    return np.digitize(np.arange(bin_edges[-1] + 1), bin_edges).take(
        values, mode="clip"
    )


def _fold_case(char: str) -> int:
    return ord(char.lower()[0]) if _classify_char(char) & _ALPHANUMERIC else 0


@cache
def _classify_char(char: str) -> int:
    """Return a character's bit flags: token classes in the low byte and separator classes in the high byte."""
    if char.isalnum():
        return (
            _UPPER
            if char.isupper()
            else _LOWER if char.islower() else _CASELESS if char.isalpha() else _DIGIT
        )
    # Combining marks, such as accents and Devanagari or Thai vowel signs, are part of the token.
    if unicodedata.category(char) in (
        "Mn",
        "Mc",
    ) and "VARIATION" not in unicodedata.name(char):
        return _LOWER if "\u0300" <= char <= "\u036f" else _CASELESS
    gap = (
        0
        if char == " "
        else 1
        << next((i for i, chars in enumerate(_GAPS) if char in chars), len(_GAPS))
    )
    return gap << 8 | (_AT if char == "@" else _JOINER if char in "._-+%" else 0)


def _build_word_lookup() -> tuple[np.ndarray, np.ndarray]:
    hashes, _ = Tokens([word for group in _WORD_LISTS for word in group]).describe()
    return (
        np.sort(hashes),
        1
        + segment_ids([len(group) for group in _WORD_LISTS])[
            hashes.argsort(kind="stable")
        ],
    )


_LISTED_SPELLINGS, _LIST_NUMBERS = _build_word_lookup()
