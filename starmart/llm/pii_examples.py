"""Generate labelled training data by inserting synthetic PII into text from an unlabelled corpus.

Real PII is rarely labelled and should not be copied into a training set. Instead, values of each
entity type are randomly generated from templates, along with hard negatives such as dates and
checksums.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator, Sequence

from starmart.llm.pii_patterns import Span, extract_digits, luhn_sum

# Template syntax: <9:4> is four digits and <h:32-40> is 32 to 40 hex digits. <w> is a lowercase
# word from the corpus, and <W> is a capitalised one.
_ALPHABETS = {
    "9": string.digits,
    "1": "12",
    "h": "0123456789abcdef",
    "A": string.ascii_uppercase,
    "K": string.ascii_uppercase + string.digits,
    "k": string.ascii_letters + string.digits,
}
_PLACEHOLDER = re.compile(r"<(\w)(?::(\d+)(?:-(\d+))?)?>")

_NO_CUES = ("{}", "{}", "{}", "{},", "{}.", "({})")
_CARD_CUES = ("card {}", "card number: {}", "Visa {}", "paid with {}")
_PHONE_CUES = (
    "phone {}",
    "Phone: {}",
    "tel. {}",
    "call {}",
    "mobile number is {}",
    "Fax: {}",
)
_SECRET_CUES = tuple(
    name + assignment
    for name in (
        "password",
        "passwd",
        "token",
        "secret",
        "api_key",
        "ACCESS_TOKEN",
        "Password",
    )
    for assignment in ("={}", ": {}", " = {}", ' = "{}"', "='{}'", '": "{}"')
)
_CARD_TEMPLATES = (
    "<9:16>",
    "<9:4> <9:4> <9:4> <9:4>",
    "<9:4>-<9:4>-<9:4>-<9:4>",
    "<9:4>.<9:4>.<9:4>.<9:4>",
)

# Each entry is (entity type or None for a hard negative, value templates, context templates).
_EXAMPLE_TEMPLATES = (
    (
        "email",
        ("<w>@<w>.com", "<w>.<w>@<w>.org", "<w>.<9:2>@<w><9:1>.<w>.net"),
        _NO_CUES,
    ),
    (
        "email",
        ("<w> [at] <w> [dot] com", "<w>.<w>(at)<w>.org", "<w> (at) <w> dot net"),
        _NO_CUES,
    ),
    ("ip", ("<1:3>.<9:1-2>.<9:1-2>.<1:3>", "<9:2>.<1:3>.<1:3>.<9:1-2>"), _NO_CUES),
    (
        "ip",
        (":".join(["<h:4>"] * 8), "2001:db8::<h:4>:<h:3-4>", "fe80::<h:4>:<h:4>"),
        _NO_CUES,
    ),
    ("card", _CARD_TEMPLATES, _NO_CUES + _CARD_CUES),
    (
        "phone",
        ("+<9:1> (<9:3>) <9:3>-<9:4>", "+<9:2> <9:2-3> <9:7>"),
        _NO_CUES + _PHONE_CUES,
    ),
    ("phone", ("(<9:3>) <9:3>-<9:4>", "<9:3>-<9:3>-<9:4>"), _NO_CUES + _PHONE_CUES),
    (
        "phone",
        ("0<9:2-4> <9:6-7>", "<9:10>", "0<9:1> <9:2> <9:2> <9:2> <9:2>"),
        _PHONE_CUES,
    ),
    ("ssn", ("<9:3>-<9:2>-<9:4>",), (*_NO_CUES, "SSN {}", "SSN: {}")),
    (
        "ssn",
        ("<9:9>", "<9:3> <9:2> <9:4>"),
        ("SSN {}", "ssn: {}", "social security number {}"),
    ),
    (
        "iban",
        ("<A:2><9:20>", "<A:2><9:2> <9:4> <9:4> <9:4> <9:4> <9:2>"),
        ("IBAN {}", "IBAN: {}"),
    ),
    ("secret", ("<h:16-64>", "<h:32-40>", "<k:8-15>", "<k:16-48>"), _SECRET_CUES),
    ("secret", ("<h:16-64>", "<k:16-48>", "<W><9:2-4>"), (*_SECRET_CUES, "Bearer {}")),
    ("secret", ("AKIA<K:16>", "ghp_<k:36>", "AIza<k:35>"), _NO_CUES),
    (
        "name",
        ("<W> <W>",),
        ("Mr. {}", "Mrs. {}", "Ms. {}", "Dr. {}", "Dear {},", "Name: {}"),
    ),
    (
        "name",
        ("<W> <W>", "<W> <A:1>. <W>"),
        ("my name is {}", "Name: {}", "Sincerely, {}"),
    ),
    (None, _CARD_TEMPLATES, (*_NO_CUES, "order {}", "tracking number {}")),
    (
        None,
        ("<9:4>-<9:2>-<9:2>", "<9:1-2>/<9:1-2>/<9:4>", "<9:2>:<9:2>:<9:2>"),
        _NO_CUES,
    ),
    (
        None,
        ("<9:1-5>", "<9:6-14>", "$<9:1-3>,<9:3>.<9:2>", "<9:4>-<9:4>", "<9:2>%"),
        _NO_CUES,
    ),
    (
        None,
        ("<9:1>.<9:1>", "<9:1>.<9:1-2>.<9:1-2>", "978-<9:1>-<9:4>-<9:4>-<9:1>"),
        _NO_CUES,
    ),
    (
        None,
        ("<9:1>.<9:1>", "<9:4>", "<9:9-10>", "<A:2>-<9:3-6>"),
        ("<W> {}", "<A:2-4> {}."),
    ),
    (
        None,
        ("<h:7-64>", "<h:8>-<h:4>-<h:4>-<h:4>-<h:12>"),
        ("commit {}", "sha: {}", "id={}", "{}"),
    ),
    (
        None,
        ("<w>", "<9:1-4>", "<w><9:1-2>", "<K:4-12>"),
        ("<w>={}", "<W>: {}", '<w> = "{}"', "{}"),
    ),
    (None, ("<W> <W>", "<W> <W> <W> <W>", "<W>. <W> <W>", "@<w>"), _NO_CUES),
    (None, ("<W> <W>", "<W>, <W> <W>", "<W>: <W> <W>", "<A:1>. <W> <W>"), _NO_CUES),
    (None, ("at <9:1-2>", "at. at. <W>", "at <w>. <W> <W>", "<w> dot <w>"), _NO_CUES),
    (
        None,
        ("token", "password", "secret", "phone", "name", "card"),
        ("{} <w> <9:1-4>",),
    ),
)

_FALLBACK_WORDS = "the of and to in that was for with this from they have".split()
_CONTEXT_WORDS = 5


def generate_synthetic_examples(
    passages: Sequence[str], num_examples: int, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield ``num_examples`` short texts, each with the spans of its synthetic PII.

    Words in ``passages`` that could be real PII are filtered out.
    """
    rng = random.Random(seed)
    sanitized = (
        [w for w in text.split() if not re.search("[0-9@=]|.{25}", w)]
        for text in passages
    )
    contexts = [words for words in sanitized if len(words) > _CONTEXT_WORDS] or [
        _FALLBACK_WORDS
    ]
    for _ in range(num_examples):
        words, spans = rng.choice(contexts), []
        text = _sample_context(rng, words)
        for kind, value_templates, context_templates in rng.choices(
            _EXAMPLE_TEMPLATES, k=rng.randint(1, 2)
        ):
            prefix, suffix = _fill_template(
                rng, rng.choice(context_templates), words
            ).split("{}")
            value = _fill_template(rng, rng.choice(value_templates), words)
            value = (
                _with_check_digit(value, kind is not None)
                if value_templates is _CARD_TEMPLATES
                else value
            )
            text = f"{text} {prefix}".lstrip()
            spans += [Span(kind, len(text), len(text) + len(value))] if kind else []
            text += f"{value}{suffix} {_sample_context(rng, words)}".rstrip()
        yield text, spans


def _sample_context(rng: random.Random, words: Sequence[str]) -> str:
    start = rng.randrange(len(words))
    return " ".join(words[start : start + rng.randint(0, _CONTEXT_WORDS)])


def _fill_template(rng: random.Random, template: str, words: Sequence[str]) -> str:
    def fill_placeholder(placeholder: re.Match) -> str:
        alphabet, min_length, max_length = placeholder.groups()
        if alphabet in _ALPHABETS:
            length = rng.randint(int(min_length), int(max_length or min_length))
            return "".join(rng.choices(_ALPHABETS[alphabet], k=length))
        alpha_words = [word for word in words if word.isalpha() and len(word) > 1]
        word = rng.choice(alpha_words or _FALLBACK_WORDS)
        return word.capitalize() if alphabet == "W" else word.lower()

    return _PLACEHOLDER.sub(fill_placeholder, template)


def _with_check_digit(number: str, is_valid: bool) -> str:
    check_digit = -luhn_sum(extract_digits(number[:-1]) + "0") % 10
    return number[:-1] + str(check_digit if is_valid else (check_digit + 1) % 10)
