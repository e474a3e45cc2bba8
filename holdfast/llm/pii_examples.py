"""Synthetic PII training examples for an unlabelled corpus.

Corpus lines provide the background text and are labelled by the regex patterns. Synthetic names, phone numbers and
secrets are inserted both with and without a cue word, along with hard negatives.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Sequence
from functools import partial
from itertools import cycle, islice, repeat
from typing import NamedTuple

from holdfast.llm.pii_patterns import Span, pattern_spans
from holdfast.llm.pii_tokens import (
    CUES,
    COMMON_WORDS,
    LINKING_WORDS,
    PARTICLES,
    has_cue,
)

_PLAIN_LINE = "The report was sent in time. It lists the open points, and the board will take them up. The rest can wait."
_CASELESS_LETTERS = (
    "王李张刘陈杨伟芳娜敏静强",
    "ابتجحدرسعفلمنهوي",
    "אבגדהוזחילמנסרש",
    "कगचजतदनपबमरलस",
)


class Example(NamedTuple):
    """A training text and all of its PII spans."""

    text: str
    spans: list[Span]


class _Phrase(NamedTuple):
    """A fragment to insert: `value` between `before` and `after`. The value is labelled as PII if `kind` is set."""

    before: str
    value: str = ""
    kind: str | None = None
    after: str = ""


def generate_examples(texts: Sequence[str], count: int, seed: int = 0) -> list[Example]:
    """Generate `count` examples by cycling over `texts`. Lines with a cue are dropped, as their labels are unknown."""
    rng, examples = random.Random(seed), []
    for text in islice(cycle(texts or [""]), count):
        lines = [*text.split("\n"), _PLAIN_LINE]
        words = "\n".join(
            line
            for line, contains_cue in zip(lines, has_cue(lines))
            if not contains_cue
        ).split(" ")
        phrases = [_Phrase(word) for word in words]
        name_phrases = partial(
            _name_phrases,
            taken={
                *re.findall(r"\w+", " ".join(words).lower()),
                *PARTICLES,
                *LINKING_WORDS,
                *COMMON_WORDS,
            },
        )
        for generate in (
            name_phrases,
            name_phrases,
            _phone_phrases,
            _secret_phrases,
            _pattern_match_phrases,
            _adjacent_number_phrases,
            _hard_negative_phrases,
            _false_cue_phrases,
        ):
            for phrase in generate(rng):
                phrases.insert(rng.randint(0, len(phrases)), phrase)
        examples.append(_write(phrases))
    return examples


def _write(phrases: list[_Phrase]) -> Example:
    parts, spans, offset = [], [], 0
    for before, value, kind, after in phrases:
        if kind:
            spans.append(
                Span(kind, offset + len(before), offset + len(before) + len(value))
            )
        parts.append(before + value + after)
        offset += len(parts[-1]) + 1
    text = " ".join(parts)
    return Example(text, pattern_spans(text) + spans)


def _fill_digit_mask(lots: random.Random, mask: str) -> str:
    return "".join(lots.choice(string.digits) if char == "#" else char for char in mask)


def _random_proper_noun(lots: random.Random) -> str:
    letters = cycle(["bcdfghklmnprstvwz", "aeiou"])
    return "".join(
        lots.choice(next(letters)) for _ in range(lots.randint(2, 11))
    ).capitalize()


def _random_lowercase_word(lots: random.Random) -> str:
    return _random_proper_noun(lots).lower()


def _random_caseless_word(lots: random.Random) -> str:
    return "".join(lots.choices(lots.choice(_CASELESS_LETTERS), k=lots.randint(1, 9)))


def _random_passphrase(lots: random.Random) -> str:
    generate_word = lots.choice(
        [
            _random_lowercase_word,
            _random_lowercase_word,
            _random_lowercase_word,
            _random_caseless_word,
        ]
    )
    return lots.choice(["", "", "", "-", "_"]).join(
        generate_word(lots) for _ in range(lots.choice([2, 2, 2, 3, 4]))
    )


def _random_code(lots: random.Random) -> str:
    alphabet = lots.choice(
        [
            string.hexdigits[:16],
            string.ascii_letters + string.digits,
            string.ascii_uppercase,
        ]
    )
    length = lots.choice([5, 7, 9, 13, 18, 30, 38])
    return (
        lots.choice(["", "", "sk-", "key_"])
        + "".join(lots.choices(alphabet, k=length))
        + _fill_digit_mask(lots, "#")
    )


def _repeat_mention_phrase(
    lots: random.Random, value: str, kind: str | None
) -> _Phrase:
    """Generate a mention of `value` without a cue, at the start, middle or end of a sentence."""
    prev_word = lots.choice(
        [
            "so",
            "so",
            "so",
            "so",
            _fill_digit_mask(lots, "##"),
            _fill_digit_mask(lots, "##-##"),
        ]
    )
    separator = lots.choice(
        [" ", " ", " ", ". ", ".\n", "\n", "? ", ": ", ", ", " | ", ' "', " ("]
    )
    after = {' "': '"', " (": ")"}.get(
        separator, lots.choice([" so", " so", " so", ",", ".", ";", "'s", ".\n", " |"])
    )
    return _Phrase(
        (
            prev_word + separator
            if value[0].isalpha() or separator[0] in ".,"
            else "so" + separator
        ),
        value,
        kind,
        after,
    )


def _name_phrases(lots: random.Random, taken: set[str]) -> list[_Phrase]:
    """Generate mentions of a capitalised, lowercase or caseless-script name, avoiding the words in `taken`."""
    generate_word = lots.choice(
        [
            _random_proper_noun,
            _random_proper_noun,
            _random_proper_noun,
            _random_lowercase_word,
            _random_caseless_word,
        ]
    )
    unused_names = (
        name for name in map(generate_word, repeat(lots)) if name.lower() not in taken
    )
    names = list(
        islice(
            unused_names,
            lots.choice(
                [1, 1, 2, 2, 2, 3 if generate_word is _random_proper_noun else 1]
            ),
        )
    )
    surname = (
        lots.choice(["", "", "", "", "", "", "van der ", f"{lots.choice(PARTICLES)} "])
        + names[-1]
    )
    full_name = " ".join([*names[:-1], surname])
    cue = lots.choice(
        [
            lots.choice(CUES["title"]) + lots.choice([". ", " "]),
            lots.choice(CUES["greeting"]) + lots.choice([" ", ", ", ",\n"]),
            lots.choice(CUES["name"]) + lots.choice([": ", ": ", " is ", " by "]),
        ]
    )
    variants = [
        *names,
        full_name,
        full_name,
        surname,
        names[-1].upper(),
        names[-1].capitalize(),
        names[-1].lower(),
        full_name.lower(),
    ]
    repeat_mentions = [
        _repeat_mention_phrase(lots, variant, "name")
        for variant in lots.choices(variants, k=lots.randint(0, 4))
    ]
    next_word = (
        _random_caseless_word(lots)
        if generate_word is _random_lowercase_word
        else _random_lowercase_word(lots)
    )
    after = lots.choice(
        [
            " so",
            f" {next_word}",
            f" {lots.choice(PARTICLES)} {next_word}",
            ",",
            ";",
            ".",
            "\n",
        ]
    )
    return [
        _Phrase(
            lots.choice([cue, cue, cue.lower(), cue.capitalize()]),
            full_name,
            "name",
            after,
        ),
        *repeat_mentions,
    ]


def _phone_phrases(lots: random.Random) -> list[_Phrase]:
    number = _fill_digit_mask(
        lots,
        lots.choice(
            ["###-###-####", "###-####", "0## #######", "##########", "(###) ###-####"]
        ),
    )
    cue = lots.choice(CUES["phone"]) + lots.choice(
        [": ", " ", ". ", " number ", " is "]
    )
    repeat_mentions = [
        _repeat_mention_phrase(
            lots, number.replace("-", lots.choice(["-", ".", ""])), "phone"
        )
        for _ in range(lots.randint(0, 2))
    ]
    return [
        _Phrase(cue, number, "phone", lots.choice(["", ",", "."])),
        *repeat_mentions,
    ]


def _secret_phrases(lots: random.Random) -> list[_Phrase]:
    value = lots.choice([_random_code, _random_passphrase])(lots)
    cue = lots.choice(CUES["secret"])
    separator, after = lots.choice(
        [
            (' = "', '"'),
            ("='", "'"),
            (": ", ""),
            ("=", ""),
            (" is ", "."),
            ('": "', '",'),
        ]
    )
    repeat_mentions = [
        _repeat_mention_phrase(lots, value, "secret") for _ in range(lots.randint(0, 2))
    ]
    return [
        _Phrase(
            lots.choice([cue, cue, cue.upper(), cue.capitalize()]) + separator,
            value,
            "secret",
            after,
        ),
        *repeat_mentions,
    ]


def _random_ip_address(lots: random.Random) -> str:
    return ".".join(str(lots.randint(0, 255)) for _ in range(4))


def _random_card_number(
    lots: random.Random, is_valid: bool = True, gaps: Sequence[str] = ("", " ", "-")
) -> str:
    candidates = (
        _fill_digit_mask(lots, lots.choice(gaps).join(["####"] * 4))
        for _ in repeat(None)
    )
    return next(
        number for number in candidates if bool(pattern_spans(number)) == is_valid
    )


def _pattern_match_phrases(lots: random.Random) -> list[_Phrase]:
    """Generate PII that the regex patterns detect.

    A card number is paired with a negative that fails the Luhn check. A phone number is repeated without its prefix.
    """
    local_number = _fill_digit_mask(
        lots, lots.choice(["###-####", "#######", "###-###-####"])
    )
    return lots.choice(
        [
            [
                _Phrase(
                    f"{_random_proper_noun(lots).lower()}{_fill_digit_mask(lots, lots.choice(['', '.##']))}@example.org"
                )
            ],
            [_Phrase(_random_ip_address(lots))],
            [
                _Phrase(_random_card_number(lots)),
                _Phrase(_random_card_number(lots, is_valid=False)),
            ],
            [
                _Phrase(
                    _fill_digit_mask(lots, lots.choice(["+# (###) ", "+## ## "]))
                    + local_number
                ),
                _repeat_mention_phrase(lots, local_number, "phone"),
            ],
        ]
    )


def _adjacent_number_phrases(lots: random.Random) -> list[_Phrase]:
    """Generate a card or phone number adjacent to another number, which must not share its label."""
    short_number = _fill_digit_mask(lots, lots.choice(["##/##", "###", "####-##-##"]))
    adjacent = lots.choice(
        [
            short_number,
            short_number,
            _random_ip_address(lots),
            _random_card_number(lots, is_valid=False, gaps=[""]),
        ]
    )
    phone = _fill_digit_mask(lots, lots.choice(["# (###) ###-####", "## ## #######"]))
    phrases = [
        _Phrase("so ", _random_card_number(lots), "card", f" {adjacent} so"),
        _Phrase(f"so {adjacent} ", _random_card_number(lots), "card", " so"),
        _Phrase("so +", phone, "phone", f" {adjacent} so"),
    ]
    # If the two numbers form one valid match, the regex span takes precedence and the phrase adds no training signal.
    before, value, kind, after = phrase = lots.choice(phrases)
    return (
        []
        if any(span.kind == kind for span in pattern_spans(before + value + after))
        else [phrase]
    )


def _hard_negative_phrases(lots: random.Random) -> list[_Phrase]:
    """Generate hard negatives: place names, numbers and codes without a cue, and a cue not followed by PII."""
    masks = [
        "##",
        "####",
        "#.#",
        "####-##-##",
        "###-####",
        "###-###-####",
        "#######",
        "#" * 16,
        "#.#.#",
        "##,###",
    ]
    place = " ".join(_random_proper_noun(lots) for _ in range(lots.randint(1, 3)))
    values = [
        place,
        place,
        place.upper(),
        *(_fill_digit_mask(lots, lots.choice(masks)) for _ in range(2)),
        _random_code(lots),
    ]
    false_cue = lots.choice(
        [
            f"{lots.choice(CUES['phone'] + CUES['secret'])}{lots.choice([' ', '. ', ' in '])}{_random_proper_noun(lots)}",
            f"{lots.choice(sum(CUES.values(), ()))} {_fill_digit_mask(lots, lots.choice(['#', '##', 'in ####', 'of #.#']))}",
        ]
    )
    numeric_text = _fill_digit_mask(
        lots,
        lots.choice(
            ["#." + "#" * lots.randint(3, 18), " ".join(["####"] * lots.randint(2, 7))]
        ),
    )
    return [
        _Phrase(false_cue),
        _Phrase(numeric_text),
        *(
            _repeat_mention_phrase(lots, value, None)
            for value in lots.choices(values, k=5)
        ),
    ]


def _false_cue_phrases(lots: random.Random) -> list[_Phrase]:
    """Generate negatives: cue words used in ordinary prose, and lowercase or caseless words without a cue."""
    word = lots.choice(
        [_random_lowercase_word, _random_lowercase_word, _random_caseless_word]
    )(lots)
    noun_cue = lots.choice(CUES["name"] + CUES["phone"] + CUES["secret"])
    separator = lots.choice(
        [" ", " ", " ", ", ", ". ", "\n", '" ', " of ", f" {lots.choice(PARTICLES)} "]
    )
    any_cue = lots.choice(sum(CUES.values(), ())) + lots.choice(
        [" ", " ", ", ", ". ", ": ", " is ", " by "]
    )
    return [
        _Phrase(lots.choice([noun_cue, noun_cue.capitalize()]) + separator + word),
        _Phrase(any_cue + lots.choice(COMMON_WORDS)),
        _repeat_mention_phrase(lots, word, None),
        _repeat_mention_phrase(lots, _random_passphrase(lots), None),
        _repeat_mention_phrase(
            lots,
            " ".join(_random_caseless_word(lots) for _ in range(lots.randint(1, 5))),
            None,
        ),
    ]
