"""Synthetic training data for the secret tagger. Real secrets cannot be shared, so they are generated at random."""

import re
from collections.abc import Iterable, Iterator
from random import Random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

# In a template, <name> samples from TEMPLATE_CHOICES[name] and <name 8-12> samples 8 to 12 characters from
# ALPHABETS[name]. The text between « and » is labelled as a secret.
ALPHABETS = {
    "alnum": ascii_letters + digits,
    "base64": ascii_letters + digits + "+/",
    "url64": ascii_letters + digits + "-_",
    "upper": ascii_uppercase + digits,
    "lower": ascii_lowercase + digits,
    "hex": digits + "abcdef",
    "HEX": digits + "ABCDEF",
    "digits": digits,
    "letters": ascii_lowercase + "äéñ",
    "capitals": ascii_uppercase + "É",
}
TEMPLATE_CHOICES = {
    "branded": [
        "AKIA<upper 16>",
        "ASIA<upper 16>",
        "AIza<url64 35>",
        "ghp_<alnum 36>",
        "glpat-<url64 20>",
        "hf_<alnum 34>",
        "sk-<alnum 32-48>",
        "sk_live_<alnum 24>",
        "xoxb-<digits 12>-<digits 12>-<alnum 24>",
        "eyJ<url64 20-34>.eyJ<url64 30-70>.<url64 43>",
    ],
    "random": [
        "<alnum 18-28>",
        "<alnum 20-64>",
        "<lower 20-48>",
        "<upper 20-40>",
        "<base64 24-64>",
        "<base64 22-42>==",
        "<url64 24-44>",
        "<hex 32-64>",
        "<HEX 32-64>",
    ],
    "value": [
        "<branded>",
        "<random>",
        "<random>",
        "<alnum 8-20>",
        "<lower 10-32>",
        "<upper 12-32>",
    ],
    "key": """password passwd pwd passphrase secret client_secret SECRET_KEY token auth_token TOKEN api_key apiKey
        API_KEY access_key private_key credential DB_PASSWORD""".split(),
    "word": "user name host path value count index cache build window report update server default timeout".split(),
    "Word": "Manager Factory Request Handler Buffer Config Sha256 Utf8 Base64 Http2 Id Name List".split(),
    "harmless": [
        "<hex 8>-<hex 4>-<hex 4>-<hex 4>-<hex 12>",
        "<word><Word><Word><Word>",
        "<word>_<word>_<word>",
        "<word><digits 1-4>",
        "v<digits 1>.<digits 1-2>.<digits 1-2>",
        "20<digits 2>-0<digits 1>-1<digits 1>T1<digits 1>:00:00Z",
        "<digits 5-19>",
        "<digits 2>.<digits 2>.<digits 1>.<digits 2>",
        "+1 (<digits 3>) 555-<digits 4>",
        "<word>.<digits 2>@<word><digits 1>.example.com",
        "https://example.com/<word>/<word><Word>/<digits 3-6>",
        "/usr/lib/<word>/<word>-<digits 1>.so",
        "#<hex 6>",
        "<upper 2-3>-<digits 3-6>",
    ],
    "prose": [
        "<letters 1-6>",
        "<letters 4-18>",
        "<letters 1-9>.",
        "<capitals 1-9>,",
        "<capitals 1><letters 1-9>",
    ],
    "name": [
        "<letters 2-9>",
        "<letters 2-6>_<letters 2-8>",
        "<capitals 1>-<capitals 1><letters 2-7>-<Word>",
    ],
    "is": [" = ", "=", ": ", " := ", " => "],
    "line": [
        '<key><is>"«<value>»"',
        "<key><is>'«<value>»'",
        "<key><is>«<value>»",
        '"<key>": "«<value>»",',
        "export <key>=«<value>»",
        "the <key> is «<value>»",
        "Authorization: Bearer «<value>»",
        "postgres://<word>:«<alnum 8-20>»@<word>.example.com/<word>",
        "«<branded>»",
        '<word>("«<branded>»")',
        "«<random>»",
        "<name> «<random>»",
        "<name><is>«<random>»",
        "<name><is><harmless>",
        "<harmless>",
        "<harmless> <word> <harmless>",
        '<word><is>"<harmless>"',
        "<word><is><harmless>",
        '"<word>": "<harmless>",',
        "<key><is>${<key>}",
        '<key> = <word>.get("<key>")',
        '<key><is>""',
        "the <key> is <word>",
    ],
}
PLACEHOLDER_PATTERN = re.compile(r"<(\w+)(?: (\d+)(?:-(\d+))?)?>")


def _render_template(template: str, rng: Random) -> str:
    def expand_placeholder(match: re.Match) -> str:
        name, min_length, max_length = match.groups()
        if min_length is None:
            return _render_template(rng.choice(TEMPLATE_CHOICES[name]), rng)
        return "".join(
            rng.choices(
                ALPHABETS[name],
                k=rng.randint(int(min_length), int(max_length or min_length)),
            )
        )

    return PLACEHOLDER_PATTERN.sub(expand_placeholder, template)


def generate_synthetic_examples(
    background_texts: Iterable[str], num_files: int = 2000, seed: int = 0
) -> Iterator[tuple[str, list[tuple[int, int]]]]:
    """Yield texts with their secret spans: given and random prose with template lines inserted, and template-only files."""
    rng = Random(seed)
    layouts = [
        (text.replace("«", '"').replace("»", '"').split(" "), " ", 0.03)
        for text in background_texts
    ]
    layouts += [
        ([_render_template("<prose>", rng) for _ in range(40)], " ", 0.03)
        for _ in range(num_files)
    ]
    layouts += [
        ([""] * rng.randint(1, 16), rng.choice("\n\n "), 1.0) for _ in range(num_files)
    ]
    for words, separator, insert_rate in layouts:
        parts = (
            part
            for word in words
            for part in (
                word,
                rng.random() < insert_rate and _render_template("<line>", rng),
            )
        )
        text, spans = "", []
        for i, segment in enumerate(
            re.split("[«»]", separator.join(filter(None, parts)))
        ):
            if i % 2:
                spans.append((len(text), len(text) + len(segment)))
            text += segment
        yield text, spans
