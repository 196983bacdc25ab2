"""Synthetic training examples for the PII tagger, for use without annotated data.

Synthetic names, secrets and phone numbers are injected into corpus lines. Each appears once with a
context cue and is then repeated without one, as are hard negatives of the same format, such as
places and checksums. Mentions without context can only be classified through the skip edges, which
gives those edges their training signal. A full name with a common given name needs no cue, and a
role that follows a name cue is a negative example.
"""

from __future__ import annotations

import random
import string

from pyspark.sql import DataFrame

from tillwork.llm.name_lists import GIVEN_NAMES, INSTITUTIONS, ROLES
from tillwork.llm.skip_chain import Example, Span
from tillwork.llm.training import sample_lines

# Pipe-delimited context templates for each entity kind.
CONTEXT_TEMPLATES = {
    "name": "Mr. {}|Mrs. {}|Ms. {}|Dr. {}|Prof. {}|Mr {}|Dr {}|Dear {},|My name is {}|Name: {}"
    "|Author: {}|Signed by {}|written by {}|please contact {}|Regards, {}|Sincerely, {}"
    "|the patient {}|Herr {}|Frau {}|Monsieur {}|Madame {}|Señor {}|Señora {}",
    "secret": 'token = "{}"|token: {}|TOKEN = "{}"|password: {}|password = "{}"|the password is {}'
    '|api_key={}|api_key = "{}"|secret: {}|secret = "{}"|Bearer {}|access key {}',
    "phone": "Phone: {}|phone {}|Tel. {}|Tel: {}|call {}|call me on {}|mobile {}|Fax: {}"
    "|Telefon {}",
}

# Context templates for hard negatives: non-PII values with the same format.
NEGATIVE_CONTEXT_TEMPLATES = {
    "name": "the city of {}|a trip to {}|made in {}|the new {}|Lake {}|Project {}|on {} Street"
    "|the {} Act|a copy of {}|works at {}|New {}|the {}|under the {}|in the {}",
    "secret": 'commit {}|checksum: {}|sha256 = "{}"|build {}|revision={}|order {}|id = "{}"',
    "phone": "invoice {}|part {}|ISBN {}|pages {}|order {}|serial {}",
}

_SYLLABLES = [
    onset + vowel
    for onset in ("", *"bcdfghjklmnprstvwz", "br", "ch", "sch", "sm", "st")
    for vowel in ("a", "e", "i", "o", "u", "an")
]
# Common surname suffixes.
_NAME_SUFFIXES = (
    "berg cia der ez for ga ier ini ley mann ner ov ra rd ski son th to ton wa".split()
)


def generate_synthetic_examples(
    documents: DataFrame, num_examples: int, max_line_chars: int, seed: int = 0
) -> list[Example]:
    """Generate annotated examples, each from two corpus lines of at most ``max_line_chars``."""
    lines = sample_lines(documents, num_examples, "[0-9@]", max_line_chars) or [
        "Nothing to add."
    ]
    rng = random.Random(seed)
    vocabulary = sorted({word for line in lines for word in line.split()})
    return [
        _inject_entities("\n".join(rng.choices(lines, k=2)), vocabulary, rng)
        for _ in range(num_examples)
    ]


def _inject_entities(
    base_text: str, vocabulary: list[str], rng: random.Random
) -> Example:
    segments: list[tuple[str, str, str | None]] = [
        ("{}", word, None) for word in base_text.split(" ")
    ]
    for kind in rng.choices(
        list(CONTEXT_TEMPLATES), weights=(2, 1, 1), k=rng.randint(0, 2)
    ):
        value = _generate_entity(kind, rng)
        is_negative = rng.random() < 0.5
        label = None if is_negative else kind
        templates = (NEGATIVE_CONTEXT_TEMPLATES if is_negative else CONTEXT_TEMPLATES)[
            kind
        ].split("|")
        context_optional = is_negative
        if kind == "name":
            # Many surnames are also ordinary words, so the tagger must not rely on spelling alone.
            corpus_word = rng.choice(vocabulary)
            if corpus_word.isalpha() and len(corpus_word) > 3 and rng.random() < 0.5:
                value = " ".join([*value.split()[:-1], corpus_word.title()])
            value, templates, context_optional = _generate_name_with_context(
                value, templates, is_negative, rng
            )
        context = rng.choice(templates + ["{}"] * len(templates) * context_optional)
        mentions = [
            (
                context + rng.choice(("", "", ",", ".")) * context.endswith("}"),
                value,
                label,
            )
        ]
        for _ in range(rng.randint(0, 2)):
            last_word = value.split()[-1]
            variants = [value, last_word, last_word.upper(), last_word.lower()]
            variant = (
                rng.choices(variants, weights=(2, 5, 1, 2))[0]
                if kind == "name"
                else value
            )
            mentions.append((rng.choice(("{}", "{}", "{},", "{}.")), variant, label))
        for mention in mentions:
            segments.insert(rng.randint(0, len(segments)), mention)

    text, spans = "", list[Span]()
    for template, value, label in segments:
        prefix, _, suffix = template.partition("{}")
        if label:
            spans.append((label, len(text + prefix), len(text + prefix + value)))
        text += f"{prefix}{value}{suffix} "
    return text, spans


def _generate_name_with_context(
    base_name: str, templates: list[str], is_negative: bool, rng: random.Random
) -> tuple[str, list[str], bool]:
    """Return a name variant or hard negative, its templates, and whether context is optional."""
    given_name = rng.choice(GIVEN_NAMES)
    surname = base_name.split()[-1]
    initials = "".join(
        f"{letter}. " for letter in rng.sample(string.ascii_uppercase, 2)
    )
    if is_negative:
        institution = f"{rng.choice([base_name, f'{given_name} {surname}'])} {rng.choice(INSTITUTIONS)}"
        role = (rng.choice(ROLES), CONTEXT_TEMPLATES["name"].split("|"), False)
        # A short word before a full stop looks like a title, but may just end a sentence.
        sentence_start = (surname, [f"{rng.choice(_SYLLABLES).title()}. {{}}"], False)
        return rng.choice(
            [(base_name, templates, True)] * 4
            + [(institution, templates, True), role, sentence_start]
        )
    middle_initial = rng.choice(["", "", "", initials[:3]])
    compound_surname = base_name.replace(" ", "-")
    variants = [
        (base_name, templates, False),
        (initials[rng.choice((0, 3)) :] + surname, templates, False),
        (
            f"{given_name} {middle_initial}{rng.choice([surname, surname, compound_surname])}",
            templates,
            True,
        ),
    ]
    return rng.choices(variants, weights=(5, 1, 3))[0]


def _generate_entity(kind: str, rng: random.Random) -> str:
    def random_string(
        alphabet: str | list[str], min_length: int, max_length: int
    ) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    if kind == "name":
        words = [
            random_string(_SYLLABLES, 1, 3) + rng.choice(_NAME_SUFFIXES)
            for _ in range(2)
        ]
        return " ".join(words[: rng.randint(1, 2)]).title()
    if kind == "phone":
        digit_groups = [
            random_string(string.digits, 3, 4) for _ in range(rng.randint(2, 3))
        ]
        return rng.choice(" -.").join(digit_groups)
    return random_string(
        rng.choice((string.hexdigits[:16], string.ascii_letters + string.digits)),
        10,
        44,
    )
