"""Labeled training sentences for the PII model. All PII values are synthetic and generated from templates."""

import random
import re
import string
from collections.abc import Iterator, Sequence

from footfall.llm.pii_features import CUE_WORDS, ENTITY_PART_WORDS
from footfall.llm.pii_rules import extract_digits, luhn_checksum

# Template syntax: <a|b> is a random choice, # is a digit, and {name} is filled by _generate_slot_value.
_ASSIGNMENT_TEMPLATE = '{secret}<=|: | = "|="| is |: "| >'
# Maps each PII kind to its prefix template and value templates.
ENTITY_TEMPLATES = {
    "email": (
        "<|||mail |contact: >",
        [
            "{word}<|.{word}|.##|#>@{word}<|#>.<com|org|example.com>",
            "{word}<|.{word}> {at} {word}< {dot} |.>com",
        ],
    ),
    "ip": (
        "<|||host |from >",
        [
            "{byte}.{byte}.{byte}.{byte}",
            "2001:db8:<:|{quad}:{quad}:{quad}:{quad}:>{quad}:{quad}",
        ],
    ),
    "card": (
        "<|||card |paid with >",
        [
            "4###############",
            "5### #### #### ####",
            "4###-####-####-####",
            "37#############",
            "34## ###### #####",
        ],
    ),
    "phone": (
        "<||{call} |{call}: >",
        [
            "<+1 |>(###) 555-####",
            "<+1-|>###-555-####",
            "###.555.####",
            "+## ## #### ####",
            "+###########",
        ],
    ),
    "name": (
        "<{title}. |{title} |name is |Name: |Dear |{naming} |{naming}, >",
        ["{Word} {Word}"],
    ),
    "address": (
        "<||at |lives at |address: >",
        ["<#|##|###|####> {Word}<| {Word}> {street}"],
    ),
    "birth_date": (
        "{birth}< | on |: >",
        [
            "19##-0#-1#",
            "1#/0#/19##",
            "2#.0#.19##",
            "<#|1#> {month} 19##",
            "{month} <#|2#>, 19##",
        ],
    ),
    "national_id": ("<|{identity} |{identity}: >", ["###-##-####"]),
    "iban": (
        "<|IBAN |account >",
        ["DE## #### #### #### #### ##", "FR## #### #### #### #### #### ###"],
    ),
    "secret": (
        _ASSIGNMENT_TEMPLATE,
        ["{hex}", "{hex}", "{key}", "{random}", "{Word}##!{word}"],
    ),
}
# Keys in this format are labeled as secrets even without a preceding cue word.
_BARE_SECRET_TEMPLATE = "{key}"
# Non-sensitive text that resembles PII.
HARD_NEGATIVE_TEMPLATES = [
    "<|{reference} |{reference} |{Word}, {reference} |{WORD} {WORD}-{WORD} ><#|#.#|#.##.#|##|###><|.|.|,>",
    "<|{reference} |in |Copyright (c) ><19##|20##|#####|########|19##-20##><|.| {Word}| {Word} {Word}>",
    "<|on |since ><20##-0#-1#|1#/0#/20##|<#|1#> {month} 20##|{month} <#|2#>, 20##|1#:3#|1#:2#:3#>",
    "<$##.##|#,###|##%|## kg|# {word} ## {word}|## ## ## ###|3##.###.9##.#|#.#.#.#.#>",
    "{reference} <{hex}|978-#-##-######-#|##########|{WORD}-####>",
    "<|||{reference} ><{unchecked}|{unchecked}|##########|############>",
    "<the |a |><{secret}|{naming}|{birth}|{call}>< {word}|. {Word} {word}|, {word}| is {word}>",
    "<{Word} {Word}|{WORD} {WORD}|{word}#|{WORD}#|@{word}|{word}.{word}|{word}_{word}|{word}-##>",
]

# A text and its (kind, start, end) entity spans.
Sentence = tuple[str, list[tuple[str, int, int]]]


def generate_synthetic_sentences(
    background_words: Sequence[str], n_sentences: int, seed: int = 0
) -> Iterator[Sentence]:
    """Yield ``n_sentences`` labeled sentences that mix ``background_words``, PII values and hard negatives."""
    rng = random.Random(seed)

    def sample_filler() -> str:
        start = rng.randrange(max(len(background_words), 1))
        size = rng.randrange(5)
        random_words = (
            _expand_template("<{word}|{word}|{word}.|{Word}>", rng) for _ in range(size)
        )
        return "".join(
            f"{word} "
            for word in background_words[start : start + size] or random_words
        )

    for _ in range(n_sentences):
        text, spans = sample_filler(), []
        for _ in range(rng.choice([1, 1, 2])):
            kind = (
                rng.choice([*ENTITY_TEMPLATES, "secret"])
                if rng.random() < 0.6
                else None
            )
            prefix, templates = ENTITY_TEMPLATES.get(
                kind, ("", HARD_NEGATIVE_TEMPLATES)
            )
            if kind == "secret" and rng.random() < 0.25:
                prefix, templates = "", [_BARE_SECRET_TEMPLATE]
            text += (prefix := _expand_template(prefix, rng))
            value = _expand_template(rng.choice(templates), rng)
            if kind == "card":
                value = _with_check_digit(value, error=0)
            if kind:
                spans.append((kind, len(text), len(text) + len(value)))
            text += (
                value
                + ('"' if prefix.endswith('"') else "")
                + _expand_template("<||||.|,> ", rng)
                + sample_filler()
            )
        yield text, spans


def _with_check_digit(number: str, error: int) -> str:
    return number[:-1] + str(
        (error - luhn_checksum(extract_digits(number)[:-1] + "0")) % 10
    )


def _expand_template(template: str, rng: random.Random) -> str:
    while "<" in template:
        template = re.sub(
            "<([^<>]*)>", lambda match: rng.choice(match[1].split("|")), template
        )
    return re.sub(
        r"#|\{(\w+)\}",
        lambda slot: (
            _generate_slot_value(slot[1], rng) if slot[1] else rng.choice(string.digits)
        ),
        template,
    )


def _generate_slot_value(name: str, rng: random.Random) -> str:
    def random_string(alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    if words := (CUE_WORDS | ENTITY_PART_WORDS).get(name):
        word = rng.choice(words.split())
        return (
            word.capitalize()
            if name in ("title", "street", "month") or rng.random() < 0.3
            else word
        )
    generators = {
        "word": lambda: random_string(string.ascii_lowercase, 4, 9),
        "Word": lambda: random_string(string.ascii_lowercase, 4, 9).capitalize(),
        "WORD": lambda: random_string(string.ascii_uppercase, 2, 7),
        "unchecked": lambda: _with_check_digit(
            _expand_template(rng.choice(ENTITY_TEMPLATES["card"][1]), rng),
            rng.randint(1, 9),
        ),
        "byte": lambda: str(rng.randrange(256)),
        "quad": lambda: random_string("0123456789abcdef", 1, 4),
        "hex": lambda: random_string("0123456789abcdef", 12, 44),
        "random": lambda: random_string(
            string.ascii_letters + string.digits * 2, 12, 44
        ),
        "key": lambda: random_string(string.ascii_uppercase, 4, 4)
        + random_string(string.ascii_uppercase + "234567", 16, 16),
    }
    return generators[name]()
