"""Generate training examples by inserting synthetic PII into text from an unlabelled corpus.

The corpus text provides in-domain non-PII context. Hard negatives teach the tagger that a cue word
or an unusual token alone is not enough, and repeat mentions without a cue train the skip edges.
"""

import random
import re
import string
from collections.abc import Iterator, Sequence
from itertools import chain, islice, repeat

from sensorlake.llm.pii.patterns import Span
from sensorlake.llm.pii.tagger import Example

# Templates for the phrases that introduce each kind of PII.
CUE_TEMPLATES = {
    "name": (
        *(
            "Mr. {}",
            "Mr {}",
            "Mrs. {}",
            "Mrs {}",
            "Ms. {}",
            "Ms {}",
            "Dr. {}",
            "Dr {}",
            "Prof. {}",
        ),
        *("Herr {}", "Frau {}", "Monsieur {}", "Madame {}", "Señor {}", "Señora {}"),
        *(
            "Dear {},",
            "name is {}",
            "Name: {}",
            "Author: {}",
            "Regards, {}",
            "Sincerely,\n{}",
        ),
    ),
    "secret": (
        *(
            "password: {}",
            "password = '{}'",
            "password is {}",
            "passwd={}",
            'token = "{}"',
        ),
        *("token: {}", "secret={}", "api_key={}", "key: {}", "Bearer {}"),
    ),
    "account": (
        *(
            "account {}",
            "account number {}",
            "account: {}",
            "passport {}",
            "passport number: {}",
        ),
        *("SSN {}", "SSN: {}", "phone {}", "phone: {}", "Tel. {}", "mobile: {}"),
    ),
}
_CUE_TEXT = " ".join(["sir", "madam", *chain(*CUE_TEMPLATES.values())]).lower()
CUES = tuple(sorted(set(re.findall(r"\w+", _CUE_TEXT))))
_NAME_CUE_TEXT = " ".join(["sir", "madam", *CUE_TEMPLATES["name"]]).lower()
NAME_CUES = tuple(sorted(set(re.findall(r"\w+", _NAME_CUE_TEXT))))
# Hard negatives: non-PII phrases that resemble a cue phrase or contain a PII-like token.
_NEGATIVE_TEMPLATES = (
    *(
        "Dear Sir,",
        "Dear Madam,",
        "{cue} {word}",
        "{cue}: {word}",
        "{cue}. {word}",
        "{cue} {year}",
    ),
    *(
        "{cue} is {word}",
        "key is {Word}",
        "account is {Word}",
        "{WORD}!! {WORD}!! {WORD}",
    ),
    *(
        "dear. {Word}",
        "name. {Word}",
        "{Word} {Word}",
        "{Word}",
        "{WORD}",
        "{year}",
        "{number}",
    ),
    *(
        "{code}",
        "{word}: {code}",
        "{word}: {Word}",
        "{word} = {number}",
        "{cue} {word} {Word}",
    ),
    *("{headline}", "{word}. {headline}", "{cue} {word}. {Word}"),
)

_WORDS_PER_EXAMPLE = 60
_PHRASES_PER_EXAMPLE = 4


def _random_word(rng: random.Random) -> str:
    syllables = range(rng.randint(2, 4))
    return "".join(
        rng.choice("bdfgklmnprstvz") + rng.choice("aeiou") for _ in syllables
    )


def _random_digits(rng: random.Random, min_length: int, max_length: int) -> str:
    return "".join(rng.choices(string.digits, k=rng.randint(min_length, max_length)))


def _random_code(rng: random.Random) -> str:
    body = rng.choices(
        string.ascii_letters + string.digits, k=rng.choice([6, 10, 22, 38])
    )
    return "".join([rng.choice(string.ascii_letters), *body, _random_digits(rng, 1, 1)])


def _random_negative_phrase(rng: random.Random) -> str:
    factories = {
        "cue": lambda: rng.choice([str.lower, str.title])(rng.choice(CUES)),
        "word": lambda: _random_word(rng),
        "Word": lambda: _random_word(rng).title(),
        "WORD": lambda: _random_word(rng).upper(),
        "headline": lambda: " ".join(
            _random_word(rng) for _ in range(rng.randint(3, 20))
        ).title(),
        "year": lambda: _random_digits(rng, 1, 4),
        "number": lambda: _random_digits(rng, 6, 13),
        "code": lambda: _random_code(rng),
    }
    return re.sub(
        r"{(\w+)}", lambda match: factories[match[1]](), rng.choice(_NEGATIVE_TEMPLATES)
    )


def _build_mention(template: str, kind: str, value: str) -> Example:
    start = template.index("{}")
    return template.format(value), [Span(kind, start, start + len(value))]


def _generate_mentions(rng: random.Random) -> Iterator[Example]:
    """Yield a PII mention with a cue plus any repeats, or a standalone card-length number."""
    kind = rng.choice(
        ["name", "name", "name", "secret", "secret", "account", "account", None]
    )
    if kind is None:
        yield _build_mention("{}", "account", _random_digits(rng, 14, 19))
        return
    names = [_random_word(rng).title() for _ in range(rng.choice([1, 2, 2, 2, 3]))]
    values = {
        "name": " ".join(names),
        "secret": _random_code(rng),
        "account": _random_digits(rng, 6, 16),
    }
    value = values[kind]
    yield _build_mention(rng.choice(CUE_TEMPLATES[kind]), kind, value)
    for _ in range(rng.randint(0, 3)):
        variants = (
            [value, names[0], names[-1], names[-1].upper()]
            if kind == "name"
            else [value]
        )
        yield _build_mention("{}", kind, rng.choice(variants))


def _sample_background_words(text: str, rng: random.Random) -> list[str]:
    """Sample a window of words with trailing whitespace, skipping likely PII and padding if short."""
    words = [
        word
        for word in re.findall(r"\S+\s", f"{text} ")
        if not re.search(r"\d", word) and word.lower().strip(" \n.,:") not in CUES
    ]
    start = rng.randrange(max(len(words) - _WORDS_PER_EXAMPLE, 0) + 1)
    words = words[start : start + _WORDS_PER_EXAMPLE]
    while len(words) < _WORDS_PER_EXAMPLE:
        sentence = " ".join(
            _random_word(rng) for _ in range(rng.randint(2, 12))
        ).capitalize()
        words += re.findall(r"\S+\s", sentence + rng.choice([". ", ". ", ", ", ".\n"]))
    return words


def _generate_example(text: str, rng: random.Random) -> Example:
    parts = [(word, []) for word in _sample_background_words(text, rng)]
    for _ in range(_PHRASES_PER_EXAMPLE):
        negative = _random_negative_phrase(rng)
        negative_repeats = [(negative.split()[-1], [])] * rng.randint(0, 2)
        for phrase, spans in [
            *_generate_mentions(rng),
            (negative, []),
            *negative_repeats,
            (_random_negative_phrase(rng), []),
        ]:
            suffix = rng.choice([*[f" {_random_word(rng)} "] * 2, ". ", ", ", "\n"])
            parts.insert(rng.randrange(len(parts) + 1), (phrase + suffix, spans))
    return _concat_examples(parts)


def generate_synthetic_examples(
    texts: Sequence[str], count: int, seed: int = 0
) -> list[Example]:
    """Generate ``count`` labelled examples by inserting phrases into ``texts`` or filler text."""
    rng = random.Random(seed)
    return [
        _generate_example(text, rng) for text in islice(chain(texts, repeat("")), count)
    ]


def _concat_examples(parts: Sequence[Example]) -> Example:
    text, spans = "", []
    for part_text, part_spans in parts:
        spans += [
            Span(kind, len(text) + start, len(text) + end)
            for kind, start, end in part_spans
        ]
        text += part_text
    return text, spans
