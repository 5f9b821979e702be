"""Customer jobs against SQL, and against brute force on small made-up rows."""

import datetime as dt
import itertools
import random
from functools import partial

import pytest

from ordertide.operators import habits, people
from ordertide.plans.current import written

ACCOUNTS = "customer_id string, full_name string, email string, phone string, birth_date date"


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def brute_people(rows):
    """Smallest account id per account, by comparing all pairs."""
    def values(r):
        phone = "".join(c for c in r[3] or "" if c in "0123456789")
        return {(k, v) for k, v in (("e", (r[2] or "").strip().lower()), ("p", phone), ("b", r[4])) if v}

    plain = {r[0]: " ".join((r[1] or "").lower().split()) for r in rows}
    person = {r[0]: r[0] for r in rows}
    links = [(a[0], b[0]) for a, b in itertools.combinations(rows, 2)
             if plain[a[0]] and plain[b[0]] and values(a) & values(b) and edits(plain[a[0]], plain[b[0]]) <= 2]
    while True:
        before = dict(person)
        for a, b in links:
            person[a] = person[b] = min(person[a], person[b])
        if person == before:
            return person


def made_up_accounts(n):
    """Invented people with up to four accounts each, changed contact details and at most one typing error per name.

    So any two of a person's names are at most two edits apart.
    """
    rng, rows, owner = random.Random(4), [], {}
    for k in range(n):
        name = " ".join(rng.choice(["Anna", "Élodie", "Jo", "Maximilian", "Li"]) + rng.choice(["", "ka", "berta"]) for _ in range(2))
        email, phone, birth = f"p{k}@example.com", f"+49 {k:06d}", dt.date(1950 + k % 50, 1, 1 + k % 28)
        for _ in range(rng.choice([1, 1, 2, 4])):
            typed = list(name)
            if rng.random() < 0.6:
                typed[rng.randrange(len(typed))] = rng.choice(["x", "", "é"])
            key = f"C-{len(rows):05d}"
            owner[key] = k
            rows.append((key, rng.choice([str, str.upper])("".join(typed)) + " ", rng.choice([email, email.upper(), None]),
                         rng.choice([phone, phone.replace(" ", "-"), ""]), birth))
    return rows, owner


def test_people_equal_brute_force_and_find_planted_duplicates(spark):
    rows, owner = made_up_accounts(120)
    rows += [(f"D-{k}", name, "shared@example.com", None, None) for k, name in enumerate(
        ["a", "b", "ab", "abc", "abcd", "abcdef", None, "", "  ", "x" * 300, "x" * 302, "x" * 305, "İstanbul", "straße", "strasse"])]
    found = people.duplicate_customers(spark.createDataFrame(rows, ACCOUNTS).repartition(4), partial(written, spark, purpose="people")).collect()
    got, want = {r.customer_id: r.person_id for r in found}, brute_people(rows)
    assert len(found) == len(rows)
    assert got == want
    assert all(r.accounts == list(want.values()).count(want[r.customer_id]) for r in found)
    pairs = [(a, b) for a, b in itertools.combinations(sorted(owner), 2)]
    planted, linked = {p for p in pairs if owner[p[0]] == owner[p[1]]}, {p for p in pairs if got[p[0]] == got[p[1]]}
    assert len(planted & linked) >= 0.8 * len(planted) and len(planted & linked) >= 0.9 * len(linked)


def test_chains_of_matches_are_one_person(spark):
    rows = [(f"C-{k:05d}", "a" * (k + 1) + "b" * (60 - k), None, "555", None) for k in range(40)]
    found = people.duplicate_customers(spark.createDataFrame(rows, ACCOUNTS), partial(written, spark, purpose="people")).collect()
    assert {(r.person_id, r.accounts) for r in found} == {("C-00000", 40)}
    assert people.duplicate_customers(spark.createDataFrame([], ACCOUNTS), partial(written, spark, purpose="people")).isEmpty()


@pytest.mark.parametrize("share, n", [("0.1", 70), ("0.005", 12), ("0.3", 10), ("1", 3)])
def test_product_sets_equal_brute_force(spark, share, n):
    rng = random.Random(n)
    baskets = [rng.sample("abcdefgé", rng.randint(1, 6)) for _ in range(n)]
    got = {tuple(r.products): (r.order_count, r.support) for r in habits.frequent_product_sets(
        spark.createDataFrame([(b,) for b in baskets], "products array<string>"), share).collect()}
    want = {}
    for size in range(3, 9):
        for chosen in itertools.combinations("abcdefgé", size):
            count = sum(set(chosen) <= set(b) for b in baskets)
            if count and count >= float(share) * n - 1e-9:
                want[chosen] = (count, count / n)
    assert got == want


def test_no_baskets_hold_no_sets(spark):
    assert habits.frequent_product_sets(spark.createDataFrame([], "products array<string>")).isEmpty()
