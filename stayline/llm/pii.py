"""PII detection for email addresses, IP addresses, card numbers and phone numbers, including obfuscated ones.

A chain of transducers deobfuscates the text: homoglyphs, invisible characters, spelled-out digits, and "at" and
"dot" in place of the symbols. Each transducer records the alignment between its output and its input. The rules
applied to the original text are then applied to the normalized text, and the matches are mapped to source offsets.
"""

import re
import unicodedata
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from stayline.llm.batches import built_once
from stayline.llm.spans import (
    Rule,
    Span,
    filter_uncovered_spans,
    match_rules,
    redact,
    iter_matching_texts,
    with_spans,
)

# Maps Cyrillic and Greek letters to the Latin letters they resemble.
HOMOGLYPHS = dict(
    zip(
        "АВЕКМНОРСТХЅІЈаеорсухѕіјһԁԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧαικνορυ",
        "ABEKMHOPCTXSIJaeopcyxsijhdqwABEZHIKMNOPTYXaikvopu",
        strict=True,
    )
)
# The soft hyphen, zero-width and direction marks, variation selectors, the keycap and the byte order mark.
INVISIBLE_CHARS = (
    "[\u00ad\u200b-\u200f\u202a-\u202e\u2060-\u2064\u20e3\ufe00-\ufe0f\ufeff]+"
)
# Spelled-out digits in English, German, French and Spanish.
DIGIT_WORDS = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
WORD_TO_DIGIT = {
    word: str(digit)
    for words in DIGIT_WORDS
    for digit, word in enumerate(words.split())
}

AT_WORD = "(?:at|arroba|arobase)"
DOT_WORD = "(?:dot|punkt|punto|point)"
BRACKETED_TEMPLATE = r" {{0,3}}[\[({{<] ?(?:{}) ?[\])}}>] {{0,3}}"
OBFUSCATED_AT = rf"{BRACKETED_TEMPLATE.format(f'{AT_WORD}|@')}| @ ?|@ |_{AT_WORD}_"
OBFUSCATED_DOT = (
    rf"{BRACKETED_TEMPLATE.format(f'{DOT_WORD}|[.]')}| (?:{DOT_WORD}|[.]) |_{DOT_WORD}_"
)
DOMAIN = rf"(?=[0-9-]{{0,62}}[a-z])(?:[a-z0-9-]{{1,63}}+(?:[.]|{OBFUSCATED_DOT})){{1,8}}[a-z]{{2}}"


def _extract_digits(match: re.Match) -> list[int]:
    return [int(character) for character in match[0] if character.isdigit()]


def _is_ip_address(match: re.Match) -> bool:
    octets = (octet.lstrip("0") for octet in match[0].split("."))
    return all(
        len(octet) < 3 or (len(octet) == 3 and octet <= "255") for octet in octets
    )


def _is_card_number(match: re.Match) -> bool:
    digits = _extract_digits(match)
    luhn_sum = sum(digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


# The first two patterns skip a non-matching run in a single pass; retrying at every offset would be quadratic.
RULES = (
    Rule(
        "email",
        r"@[A-Za-z0-9-]+\.",
        r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?",
        itemgetter(1),
    ),
    Rule(
        "ip", r"[0-9](\.[0-9]+){3}", r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}", _is_ip_address
    ),
    Rule("card", r"[0-9]([ -]?[0-9]){11}", r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    Rule(
        "phone",
        r"\+[0-9][ ().0-9-]{8}",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(_extract_digits(match)) <= 15,
    ),
)


class Edit(NamedTuple):
    """A range in a transducer's output, and the input range that it replaces."""

    start: int
    end: int
    source_start: int
    source_end: int


class Transducer(NamedTuple):
    """Rewrites matches of ``pattern`` and copies everything else. ``cue`` is a prefilter for the texts that need it."""

    cue: str
    pattern: str
    output: Callable[[re.Match], str]

    def apply(self, text: str) -> tuple[str, list[Edit]]:
        """Return the rewritten text and the edits that shift offsets."""
        edits = [Edit(0, 0, 0, 0)]

        def rewrite(match: re.Match) -> str:
            replacement = self.output(match)
            if len(replacement) != len(match[0]):
                start = match.start() + edits[-1].end - edits[-1].source_end
                edits.append(Edit(start, start + len(replacement), *match.span()))
            return replacement

        return re.sub(self.pattern, rewrite, text), edits


def _get_source_range(position: int, edits: list[Edit]) -> tuple[int, int]:
    """Return the range of a transducer's input that produced the output character at ``position``."""
    edit = edits[bisect_right(edits, position, key=lambda edit: edit.start) - 1]
    if position < edit.end:
        return edit.source_start, edit.source_end
    source_position = edit.source_end + position - edit.end
    return source_position, source_position + 1


def _map_span_to_source(span: Span, edit_history: list[list[Edit]]) -> Span:
    start, end = span.start, span.end
    for edits in reversed(edit_history):
        start = _get_source_range(start, edits)[0]
        end = _get_source_range(end - 1, edits)[1]
    return Span(span.kind, start, end, plain=False)


def _to_ascii_equivalent(character: str) -> str | None:
    normalized = unicodedata.normalize("NFKC", character)
    if len(normalized) == 1 and normalized.isascii():
        return normalized
    if character.isdigit():
        return str(unicodedata.digit(character))
    if unicodedata.category(character) == "Pd" or character == "\N{MINUS SIGN}":
        return "-"
    return HOMOGLYPHS.get(character)


def _deobfuscate_at_sign(match: re.Match) -> str:
    """Restore "@". A bare "at" is usually just a word, so it needs unusual casing, local part or domain to qualify."""
    if match["bare"] is None or re.search(
        OBFUSCATED_DOT, match["domain"], re.IGNORECASE
    ):
        return "@"
    local_part = re.search(
        r"[\w.]*$", match.string[max(0, match.start() - 64) : match.start()]
    )[0]
    is_handle = not local_part.isalpha() and any(map(str.isalpha, local_part))
    return (
        "@"
        if is_handle or (match["bare"].isupper() and local_part.islower())
        else match[0]
    )


@built_once
def _build_transducers() -> tuple[Transducer, ...]:
    ascii_table = {
        code: ascii_char
        for code in range(0x80, 0x20000)
        if (ascii_char := _to_ascii_equivalent(chr(code)))
    }
    digit = f"(?:{'|'.join(WORD_TO_DIGIT)})"
    letter = r"[^\W\d_]"
    return (
        Transducer(INVISIBLE_CHARS, INVISIBLE_CHARS, lambda match: ""),
        Transducer(
            f"[{''.join(map(chr, ascii_table))}]",
            "(?s).+",
            lambda match: match[0].translate(ascii_table),
        ),
        Transducer(
            f"(?i)(^|[^a-z]){digit}([^a-z]|$)",
            f"(?i)(?<!{letter})({digit})(?!{letter})(?:(?:,? |-)(?={digit}(?!{letter})))?",
            lambda match: WORD_TO_DIGIT.get(match[1].lower(), match[0]),
        ),
        Transducer(
            f"(?i)({OBFUSCATED_AT}| {AT_WORD} )[a-z0-9-]+([.]|{OBFUSCATED_DOT})[a-z0-9]",
            f"(?i)(?<=[a-z0-9])(?:{OBFUSCATED_AT}| (?P<bare>{AT_WORD}) )(?=(?P<domain>{DOMAIN}))",
            _deobfuscate_at_sign,
        ),
        Transducer(
            f"(?i){OBFUSCATED_DOT}",
            f"(?i)(?<=[a-z0-9])(?:{OBFUSCATED_DOT})(?=[a-z0-9])",
            lambda match: ".",
        ),
        Transducer("(?i)plus ?[0-9]", r"(?i)\bplus ?(?=[0-9])", lambda match: "+"),
    )


class PersonalDataScanner:
    """Finds the plain identifiers in each text, plus those that match only after deobfuscation."""

    kinds = tuple(rule.kind for rule in RULES)

    def __init__(self) -> None:
        self.transducers = _build_transducers()

    def __call__(self, texts: pa.Array) -> list[list[Span]]:
        spans = match_rules(RULES, texts)
        edit_histories = defaultdict(list)
        for transducer in self.transducers:
            changed = np.zeros(len(texts), bool)
            rewritten = []
            for row, text in iter_matching_texts(transducer.cue, texts):
                output, edits = transducer.apply(text)
                changed[row] = True
                rewritten.append(output)
                edit_histories[row].append(edits)
            if rewritten:
                texts = pc.replace_with_mask(
                    texts, changed, pa.array(rewritten, texts.type)
                )

        deobfuscated = texts.take(pa.array(edit_histories, pa.int64()))
        for (row, edit_history), matched_spans in zip(
            edit_histories.items(), match_rules(RULES, deobfuscated)
        ):
            spans[row] += list(
                filter_uncovered_spans(
                    spans[row],
                    [_map_span_to_source(span, edit_history) for span in matched_spans],
                )
            )
        return spans


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add a ``spans`` column of email, ip, card and phone matches. See ``with_spans`` for edge-case handling."""
    return with_spans(docs, PersonalDataScanner())


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Redact every identifier, including any characters that obfuscate it. A null text stays null."""
    return redact(docs, PersonalDataScanner())
