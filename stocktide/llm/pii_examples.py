"""Synthetic labelled training data for the PII tagger, for use when no labelled dataset is available.

All names, numbers and credentials are generated from random letters and digits.
"""

import random
import string
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from stocktide.llm.pii import CUES, KEY_PREFIXES, SPANS_TYPE, TAGGED_KINDS
from stocktide.llm.pii_patterns import Span, luhn_sum

# Placeholders in TAGGED_KINDS become labelled spans. A "cue_*" placeholder is filled with a cue word of that class.
PII_TEMPLATES = (
    "{cue_title} {name}",
    "{cue_title}. {name}",
    "my name is {name}",
    "{cue_name}: {name}",
    "lives at {address}",
    "{cue_address}: {address}",
    "{address}",
    "{cue_phone}: {phone}",
    "{cue_phone} {word} {phone}",
    "{cue_account}: {account}",
    "{cue_account} {word} {account}",
    "{cue_birth} {word} {birth_date}",
    "date of {cue_birth}: {birth_date}",
    "{cue_secret}: {secret}",
    '{cue_secret} = "{secret}"',
    "{secret:assigned}",
    "{secret:key}",
    "{word}. {secret:key} {Word} {secret:assigned}",
    "{card}",
    "{phone:abroad} {card}",
    "{card} {number}.{number}.{number}.{number} {card}",
    "{number} {card} {phone:abroad} {word}",
)
NON_PII_TEMPLATES = (
    "{Word} {Word}",
    "{Word} {Word},",
    "{heading}",
    "{heading}, {heading}",
    "{listing}",
    "{Word}: {Word} {word}",
    "{word} is {Word} {Word}",
    "{word} | {Word} | {word}. | {word}",
    "{WORD} {WORD}-{WORD} {number}.{number}.",
    "{WORD} {WORD}{WORD}{WORD} {WORD}{WORD}",
    "{WORD} {Word} {Word}, {word} {number}.",
    "{Word} {Word}, {Word} {number}.{number}",
    "{number} {word} {word}",
    "{number} {Word} {word}",
    "{word} {number} {number}",
    "{word} {date}",
    "{word} {number}.{number}.{number}.{number}",
    "{word} {number}{number}{number}{number}{number}",
    "{word} = {number}",
    "{word}={word}",
    "{word} {checksum}",
    "https://{word}.example.org/{word}/{number}",
    "#{word} ... {word}!!! ${number} ({word}) {number}%",
    "{word}{symbols} {Word}.{symbols} {Word} {word}{symbols} {Word}{symbols} {Word},{symbols}",
    "{cue_any} {word}",
    "{cue_any} {word} {word}",
    "{cue_other}. {Word} {word}",
)
BETWEEN = (
    "{word}",
    "{word} {word},",
    "{word}, {word} {word}",
    "{word}. {Word} {word}",
    "{word}. {Word}. {Word}",
)
MIXED_CUES = {
    "cue_any": list(CUES),
    "cue_other": [name for name in CUES if name != "title"],
}
# Format masks: 9 is any digit, A any uppercase letter and f any hexadecimal digit.
VALUE_FORMATS = {
    "phone": (
        "(999) 999-9999",
        "999-999-9999",
        "999.999.9999",
        "099 9999 9999",
        "09 99 99 99 99",
        "0999/9999999",
    ),
    "abroad": (
        "+9 (999) 999-9999",
        "+99 999 9999999",
        "+99 9 99 99 99 99",
        "+9-999-999-9999",
    ),
    "symbols": ("!", "?!", "***", "~"),
    "account": (
        "999-99-9999",
        "AA99 9999 9999 9999 9999 99",
        "AA99999999999999999999",
        "A99999999",
        "9999999999",
    ),
    "date": ("99/99/1999", "1999-09-99", "99.09.1999", "9/9/1999"),
    "number": ("9", "9", "99", "999", "9999"),
    "checksum": ("f" * 8, "f" * 40),
}


def generate_synthetic_examples(
    spark: SparkSession, num_examples: int = 1500, seed: int = 0
) -> DataFrame:
    """Generate ``num_examples`` (text, spans) rows of random text containing PII and similar-looking non-PII."""
    generator = _ExampleGenerator(seed)
    texts, spans = zip(*(generator.example() for _ in range(num_examples)))
    span_type = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
    table = pa.table(
        {
            "text": texts,
            "spans": pa.array(
                [list(map(tuple, row)) for row in spans], pa.list_(span_type)
            ),
        }
    )
    return spark.createDataFrame(table, f"text string, spans {SPANS_TYPE}")


class _ExampleGenerator:
    def __init__(self, seed: int):
        self._random = random.Random(seed)

    def example(self) -> tuple[str, list[Span]]:
        choose = self._random.choice
        parts = [
            choose(PII_TEMPLATES) + choose(("", "", ",", ". {Word}")),
            choose(NON_PII_TEMPLATES),
            choose(NON_PII_TEMPLATES),
        ]
        self._random.shuffle(parts)
        segments = [
            choose(("", *BETWEEN)),
            *(segment for part in parts for segment in (part, choose(BETWEEN))),
        ]
        text, spans = "", []
        for literal, field, variant, _ in string.Formatter().parse(
            " ".join(segments[: choose((-1, None))]).strip()
        ):
            value = self._fill(field, variant) if field else ""
            text += literal + value
            if field in TAGGED_KINDS:
                spans.append(Span(field, len(text) - len(value), len(text)))
        return text, spans

    def _fill(self, field: str, variant: str = "") -> str:
        if field.startswith("cue_"):
            cue_classes = MIXED_CUES.get(field, [field.removeprefix("cue_")])
            cue = self._random.choice(CUES[self._random.choice(cue_classes)])
            return (
                cue.capitalize()
                if field == "cue_title" or self._random.random() < 0.5
                else cue
            )
        if formats := VALUE_FORMATS.get(variant or field.removeprefix("birth_")):
            return self._spell(self._random.choice(formats))
        generators: dict[str, Callable[[], str]] = {
            "word": self._word,
            "Word": lambda: self._word().capitalize(),
            "WORD": lambda: self._word().upper(),
            "heading": lambda: self._capitalised(self._random.randint(1, 14)),
            "listing": lambda: self._fill("heading").replace(
                " ", self._random.choice((", ", ". "))
            ),
            "name": lambda: self._capitalised(self._random.choice((1, 2, 2, 2, 3))),
            "address": self._address,
            "card": self._card,
            "secret": lambda: self._secret(variant),
        }
        return generators[field]()

    def _address(self) -> str:
        street_suffix = self._random.choice(CUES["street"]).capitalize()
        return f"{self._fill('number')} {self._capitalised(self._random.choice((1, 1, 2)))} {street_suffix}"

    def _card(self) -> str:
        digits = [
            self._random.randrange(10) for _ in range(self._random.choice((14, 15, 15)))
        ]
        return "".join(map(str, [*digits, -luhn_sum([*digits, 0]) % 10]))

    def _secret(self, variant: str) -> str:
        letters = self._random.choice(
            ("abcdef", string.ascii_uppercase * 4, string.ascii_letters)
        )
        digits = self._random.choice(("", *[string.digits] * 3))
        value = self._draw(
            letters + digits, self._random.choice((8, 12, 16, 18, 24, 32, 40))
        )
        if variant == "key":
            return self._random.choice(KEY_PREFIXES) + value + self._draw(letters, 4)
        return (
            f"{self._fill('cue_secret')}={value}"
            if variant == "assigned"
            else value + self._spell("9")
        )

    def _capitalised(self, count: int) -> str:
        return " ".join(
            self._draw(string.ascii_lowercase, self._random.randint(3, 10)).title()
            for _ in range(count)
        )

    def _word(self) -> str:
        return self._draw(
            string.ascii_lowercase, min(1 + int(self._random.expovariate(0.17)), 30)
        )

    def _spell(self, format_mask: str) -> str:
        alphabets = {
            "9": string.digits,
            "A": string.ascii_uppercase,
            "f": "0123456789abcdef",
        }
        return "".join(
            self._random.choice(alphabets.get(char, char)) for char in format_mask
        )

    def _draw(self, alphabet: str, length: int) -> str:
        return "".join(self._random.choices(alphabet, k=length))
