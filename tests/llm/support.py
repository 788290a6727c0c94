"""Small test corpora and naive reference implementations of the operators. All texts are synthetic."""

import hashlib
import random
import re
from itertools import combinations

import duckdb

SYLLABLES = [
    onset + vowel
    for onset in "b d f g k l m n p r s t v z".split()
    for vowel in "a e i o u é".split()
]
COMMON_WORDS = "the a of and is to in".split()

# Characters that commonly expose bugs in tokenization, case mapping and offsets.
EDGE_CASE_FRAGMENTS = [
    *"'' \n\tsdlve1!A\0\x1c\x85\xa0²éİΣ漢😀Å≠",
    "re",
    "ll",
    "the",
    "<|endoftext|>",
    "<|",
    "  ",
]
EDGE_CASE_FRAGMENTS += map(
    chr, (0x301, 0x323, 0x344, 0xF73, 0x1100, 0x1161, 0x11A8, 0x2000, 0x10D4A)
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t",
    "one",
    "\0",
    "漢字😀 é",
    "same same",
    "same same",
    "x" * 60_000,
    "ab " * 60_000,
]


def prose(seed: int, num_words: int) -> list[str]:
    rng = random.Random(seed)
    return [
        (
            rng.choice(COMMON_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(SYLLABLES, k=3))
        )
        for _ in range(num_words)
    ]


# A document larger than 3 MB.
BOOK = " ".join(prose(7777, 520_000))


def edited(words: list[str], num_edits: int, seed: int) -> list[str]:
    rng, words = random.Random(seed), list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = rng.choice(
            [[], ["the"], [f"new{rng.random()}"], [words[pos], "and"]]
        )
    return words


def create_docs_df(spark, texts, ids=None):
    texts = [" ".join(text) if isinstance(text, list) else text for text in texts]
    return spark.createDataFrame(
        list(zip(ids or range(len(texts)), texts)), "doc_id BIGINT, text STRING"
    ).coalesce(3)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def listed(spans) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def find_connected_components(sets: list[set], threshold_pct: int) -> list[int]:
    """Return, for each set, the lowest index in its connected component of the Jaccard similarity graph."""
    component_ids = list(range(len(sets)))
    for a, b in combinations(range(len(sets)), 2):
        overlap = len(sets[a] & sets[b])
        if overlap and 100 * overlap >= threshold_pct * (
            len(sets[a]) + len(sets[b]) - overlap
        ):
            low, high = sorted((component_ids[a], component_ids[b]))
            component_ids = [
                low if component_id == high else component_id
                for component_id in component_ids
            ]
    return component_ids


def run_duckdb_query(data_dir: str, sql: str) -> list[dict]:
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        result = connection.execute(sql)
        return [
            dict(zip([column[0] for column in result.description], row))
            for row in result.fetchall()
        ]
