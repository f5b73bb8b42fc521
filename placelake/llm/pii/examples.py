"""Generate training examples for an unlabelled corpus by inserting synthetic PII into its passages.

Each entity appears once after a cue and may be repeated without one. Hard negatives use the same formats and repeat as
often, but have no cue. An uncued mention can therefore be distinguished from a negative only through its skip edges,
which trains their weights. Some names and secrets are lower case, and some cues are followed by ordinary text, as in
"contact the office".
"""

import random
import re
import string
from collections.abc import Sequence
from itertools import chain, pairwise

from placelake.llm.pii.patterns import Span

# Phrases that introduce each kind of entity, in English, German, French and Spanish.
CUE_TEMPLATES = {
    "name": (
        "Mr. {}|Mr {}|Mrs. {}|Mrs {}|Ms. {}|Mx. {}|Dr. {}|Dr {}|Prof. {}|Dear {},|my name is {}|Name: {}|signed by {}|"
        "written by {}|contact {}|Regards, {}|patient {}|Herr {}|Frau {}|mein Name ist {}|Monsieur {}|Madame {}|"
        "je m'appelle {}|Sr. {}|Sra. {}|me llamo {}"
    ).split("|"),
    "phone": "phone {}|Phone: {}|Tel. {}|tel: {}|call {}|call me at {}|mobile {}|fax {}|Telefon {}|tél. {}".split(
        "|"
    ),
    "account": "account {}|account number {}|Account: {}|passport {}|SSN {}|SSN: {}|IBAN {}|Konto {}|DNI {}".split(
        "|"
    ),
    "secret": 'token = "{}"|token: {}|password: {}|password is {}|api_key={}|secret = "{}"|Bearer {}'.split(
        "|"
    ),
}
# Contexts in which values of the same format are not PII.
NEGATIVE_TEMPLATES = {
    "name": "{}|{}|in {}|the {}|from {}|this is {}|das ist {}|made by {}|{} Street|Title: {}".split(
        "|"
    ),
    "phone": "{}|{}|pages {}|ISBN {}|at {}".split("|"),
    "account": "{}|{}|version {}|total: {}|part number {}".split("|"),
    "secret": '{}|{}|commit {}|checksum: {}|colour = "{}"|size={}'.split("|"),
}
# Cues that are also everyday words.
_DISTRACTOR_CUES = "contact|patient|dear|written by|signed by|call|phone|mobile|account|passport|token|password is".split(
    "|"
)
_UNCUED_MENTION_COUNTS = (0, 0, 0, 1, 1, 2, 3, 8)
_LOWER_CASE_SHARE, _IDLE_CUE_SHARE = 0.25, 0.3

Phrase = list[tuple[str, str | None]]


def generate_training_examples(
    passages: Sequence[str], n_examples: int, seed: int
) -> tuple[list[str], list[list[Span]]]:
    """Return ``n_examples`` passages, each with an entity and a hard negative inserted, along with the entity spans.

    Passages that already contain a cue word are skipped, since they may contain real, unlabelled PII.
    """
    cue_words = {
        re.findall(r"[^\W_]+", cue)[-1].lower()
        for cue in chain(*CUE_TEMPLATES.values())
    }
    cue_words -= set(re.findall(r"\w+", " ".join(chain(*NEGATIVE_TEMPLATES.values()))))
    passages = [
        passage
        for passage in passages
        if cue_words.isdisjoint(re.findall(r"[^\W_]+", passage.lower()))
    ]
    rng = random.Random(seed)
    kinds = [kind for kind, cues in CUE_TEMPLATES.items() for _ in cues]
    texts, entity_spans = [], []
    for example_idx in range(n_examples):
        words = (
            passages[example_idx % len(passages)].split(" ")
            if passages
            else _generate_filler_sentences(rng)
        )
        phrases: list[Phrase] = [[(word, None)] for word in words]
        # Avoid inserting next to a capitalised word, which would make a name's boundary ambiguous.
        insert_positions = [
            pos
            for pos, pair in enumerate(pairwise(words), 1)
            if "".join(pair).islower()
        ] or [0]
        insertions = _generate_mentions(
            rng, rng.choice(kinds), True
        ) + _generate_mentions(rng, rng.choice(kinds), False)
        if rng.random() < _IDLE_CUE_SHARE:
            insertions.append([(rng.choice(_DISTRACTOR_CUES), None)])
        for phrase in insertions:
            pos = (
                insert_positions.pop(rng.randrange(len(insert_positions)))
                if len(insert_positions) > 1
                else insert_positions[0]
            )
            phrases[pos] = [
                *phrase,
                (" " if len(phrases[pos]) == 1 and pos else "; ", None),
                *phrases[pos],
            ]
        text, spans = "", []
        for phrase in phrases:
            for part, kind in [*phrase, (" ", None)]:
                if kind:
                    spans.append((kind, len(text), len(text) + len(part)))
                text += part
        texts.append(text)
        entity_spans.append(spans)
    return texts, entity_spans


def _generate_mentions(
    rng: random.Random, kind: str, is_personal: bool
) -> list[Phrase]:
    value = _generate_entity_value(rng, kind)
    label = kind if is_personal else None
    prefix, suffix = rng.choice(
        (CUE_TEMPLATES if is_personal else NEGATIVE_TEMPLATES)[kind]
    ).split("{}")
    phrases = [
        [
            (prefix, None),
            (value, label),
            (suffix or rng.choice(["", "", ".", ","]), None),
        ]
    ]
    for _ in range(rng.choice(_UNCUED_MENTION_COUNTS)):
        surname = value.split()[-1]
        variants = (
            [value, value, *value.split(), surname.upper(), surname.lower()]
            if kind == "name"
            else [value]
        )
        left_context = rng.choice(
            [
                "",
                "",
                f"{_generate_word(rng)}. ",
                f"{_generate_word(rng)}.\n",
                f"\n{_generate_word(rng).title()} ",
            ]
        )
        phrases.append(
            [
                (left_context, None),
                (rng.choice(variants), label),
                (rng.choice(["", "", ".", ","]), None),
            ]
        )
    return phrases


def _generate_entity_value(rng: random.Random, kind: str) -> str:
    if kind in ("name", "secret") and rng.random() < _LOWER_CASE_SHARE:
        return (" " if kind == "name" else "").join(
            _generate_word(rng) for _ in range(rng.choice((1, 2, 2)))
        )
    if kind == "name":
        return " ".join(
            _generate_word(rng).capitalize() for _ in range(rng.choice((1, 2, 2)))
        )
    if kind == "secret":
        alphabet = rng.choice(
            (string.hexdigits[:16], string.ascii_letters + string.digits)
        )
        return "".join(
            rng.choices(alphabet, k=rng.choice((7, 11, 19, 31, 39)))
            + [rng.choice(string.digits)]
        )
    formats = {
        "phone": (
            "###-###-####",
            "(###) ###-####",
            "###-####",
            "0### #######",
            "### ### ####",
        ),
        "account": (
            "###-##-####",
            "########",
            "##########",
            "X#######",
            "DE####################",
        ),
    }
    return "".join(
        rng.choice(string.digits) if char == "#" else char
        for char in rng.choice(formats[kind])
    )


def _generate_word(rng: random.Random) -> str:
    syllables = (
        rng.choice("bdfghklmnprstvz") + rng.choice("aeiou")
        for _ in range(rng.randint(2, 4))
    )
    return "".join(syllables)[rng.randrange(2) :]


def _generate_filler_sentences(rng: random.Random) -> list[str]:
    """Return the words of random filler sentences, used when the corpus has no usable passages."""
    sentences = (
        " ".join(_generate_word(rng) for _ in range(rng.randint(3, 12))).capitalize()
        + "."
        for _ in range(6)
    )
    return " ".join(sentences).split(" ")
