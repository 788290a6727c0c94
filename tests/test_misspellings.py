"""Tests that the edit-distance join matches a brute-force pairwise comparison. All email addresses are synthetic."""

import random
from itertools import combinations

import pytest

from stayline.combined import queries
from stayline.operators import edits
from tests.support import read_exports, collect_sorted_tuples, write_exports


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
    return row[-1]


def add_typos(rng: random.Random, text: str) -> str:
    for _ in range(rng.randint(0, 2)):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos]
            + rng.choice(["", "a", "é", "è", "😀"])
            + text[pos + rng.randint(0, 1) :]
        )
    return text


def found_pairs(spark, texts, max_distance):
    pairs = edits.find_similar_pairs(
        spark.createDataFrame([(text,) for text in texts], "email STRING"),
        "email",
        max_distance,
    )
    return sorted((*sorted(pair), dist) for *pair, dist in collect_sorted_tuples(pairs))


@pytest.mark.parametrize(("most", "comparisons"), [(2, 64), (2, 0), (1, 1), (3, 8)])
def test_finds_all_pairs_regardless_of_block_splitting(
    spark, monkeypatch, most, comparisons
):
    monkeypatch.setattr(edits, "FEW_COMPARISONS", comparisons)
    rng = random.Random(most)
    base_texts = [
        "",
        "a",
        "aé",
        "abab",
        "aaaaaa",
        "ada@example.test",
        "bob@example.test",
    ]
    texts = sorted(
        {add_typos(rng, base_text) for base_text in base_texts for _ in range(40)}
    )
    expected = [
        (a, b, dist)
        for a, b in combinations(texts, 2)
        if (dist := distance(a, b)) <= most
    ]
    assert found_pairs(spark, texts, most) == expected


def test_shared_domain_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(0)
    original_compare = edits._compare
    comparison_counts = []

    def count_and_compare(entries, max_distance):
        block_counts = entries.groupBy("block").pivot("probes", [True, False]).count()
        comparison_counts.append(
            block_counts.selectExpr("coalesce(sum(`true` * `false`), 0)").first()[0]
        )
        return original_compare(entries, max_distance)

    monkeypatch.setattr(edits, "_compare", count_and_compare)
    texts = [f"{rng.getrandbits(48):012x}@mail.example.test" for _ in range(4000)]
    assert found_pairs(spark, [*texts, "x" + texts[0]], 2) == [
        (texts[0], "x" + texts[0], 1)
    ]
    assert sum(comparison_counts) < len(texts) ** 2 / 20


def test_counts_each_account_once_and_excludes_identical_keys(spark, tmp_path):
    def make_members(*emails):
        return [{"member_id": n, "email": email} for n, email in enumerate(emails)]

    long_email = "x" * 3000 + "@example.test"
    room_members = make_members(
        " Ada@X.test", "ada@x.test", "", "daa@x.test", long_email
    )
    service_members = make_members(
        "ADA@x.test ", "adä@x.test", " ", "adz@x.test", "ab", "y" + long_email[1:-1]
    )
    folder = write_exports(
        tmp_path, room_members=room_members, service_members=service_members
    )
    assert collect_sorted_tuples(
        queries.misspelt_member_emails(spark, folder).drop("email_key")
    ) == [
        ("room_members", 0, 3, "adz@x.test", 1),
        ("room_members", 1, 3, "adz@x.test", 1),
        ("room_members", 3, 3, "ada@x.test", 2),
        ("room_members", 4, 1, "y" + long_email[1:-1], 2),
        ("service_members", 0, 3, "adz@x.test", 1),
        ("service_members", 1, 4, "ada@x.test", 1),
        ("service_members", 3, 4, "ada@x.test", 1),
        ("service_members", 5, 1, long_email, 2),
    ]


def test_report_matches_brute_force_comparison(spark, folder):
    tables, matches = read_exports(folder), {}
    table_names = ("room_members", "service_members")
    accounts = [
        (name, row["member_id"], row["email"].strip(" ").lower())
        for name in table_names
        for row in tables[name]
    ]
    bigrams = {key: set(zip(key, key[1:])) for _, _, key in accounts}
    for a, b in combinations(accounts, 2):
        # One edit changes at most two bigrams, so this prefilter skips most of the slow distance computations.
        if len(bigrams[a[2]] - bigrams[b[2]]) <= 4 and (
            dist := distance(a[2], b[2])
        ) in (1, 2):
            for account, other in ((a, b), (b, a)):
                matches.setdefault(account, []).append((dist, other[2]))
    expected = sorted(
        (*account, len(similar), *min(similar)[::-1])
        for account, similar in matches.items()
    )
    assert (
        expected
        and collect_sorted_tuples(queries.misspelt_member_emails(spark, folder))
        == expected
    )
