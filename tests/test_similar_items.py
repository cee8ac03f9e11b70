"""Similar catalog entries and basket rules against plain models. All entries are made up for the tests."""

import random
import re
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import pytest

from basketry.operators.baskets import basket_rules
from basketry.operators.graph import connected_components
from basketry.plans import catalog
from basketry.sources import read_table


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, last[j] + 1, last[j - 1] + (x != y)))
    return row[-1]


def grouped(items):
    """(group, size, sources) of each entry, by comparing all of them."""
    plain = {i: (re.sub(" +", " ", (t or "").lower().strip(" ")), {w for w in re.split("[ \t\r\n]+", (d or "").lower()) if w}) for i, _, t, d in items}
    group = {i: i for i in plain}
    for a, b in combinations(sorted(plain), 2):
        (t, d), (u, e) = plain[a], plain[b]
        if t and u and d and e and abs(len(t) - len(u)) < 3 and 2 * len(d & e) >= len(d | e) and edits(t, u) <= 2:
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {i: new if g == old else g for i, g in group.items()}
    members = defaultdict(list)
    for i, source, *_ in items:
        members[group[i]].append(source)
    return {i: (group[i], len(members[group[i]]), len(set(members[group[i]]))) for i in plain}


def test_similar_partner_items(spark, odd):
    frame = read_table(spark, odd, "partner_items")
    items = [(r.item_id, r.source, r.title, r.description) for r in frame.collect()]
    found = {r.item_id: (r.group_id, r.group_size, r.sources) for r in catalog.resolve_similar_items(spark, odd).collect()}
    assert found == grouped(items)


@pytest.mark.parametrize("least", [1, 3])
def test_basket_rules_equal_a_plain_count(spark, least):
    rng = random.Random(32)
    baskets = {s: set(rng.choices(range(12), weights=range(1, 13), k=rng.randrange(1, 6))) for s in range(150)} | {999: set(range(500))}
    rows = [(s, p) for s, basket in baskets.items() for p in basket for _ in range(1 + p % 2)]
    counts = defaultdict(int)
    for basket in baskets.values():
        for size in range(1, 6):
            for products in combinations(sorted(p for p in basket if p < 12), size):
                counts[products] += 1
    support, sure, total = Fraction(1, 20), Fraction(1, 4), len(baskets)
    expected = {}
    for products, n in counts.items():
        for consequent in products:
            rest = tuple(p for p in products if p != consequent)
            if rest and n >= max(least, total * support) and Fraction(n, counts[rest]) >= sure:
                expected[rest, consequent] = (n, n / counts[rest], n / counts[rest] / (counts[(consequent,)] / total))
    adds = spark.createDataFrame(rows, "session_id long, product_id long")
    found = {(tuple(r.antecedent), r.consequent): (r.baskets, r.confidence, r.lift) for r in basket_rules(adds, support, sure, least).collect()}
    assert found.keys() == expected.keys() and any(len(a) > 1 for a, _ in found)
    assert all(found[k] == pytest.approx(v) for k, v in expected.items())
    assert basket_rules(adds.limit(0), support, sure).count() == 0


def test_components_of_chains_and_stars(spark):
    rng = random.Random(33)
    for edges in ([(i, i + 1) for i in range(40)], [(9, i) for i in range(9)], [(5, 5)], [(rng.randrange(90), rng.randrange(90)) for _ in range(60)]):
        group = {i: i for e in edges for i in e}
        for a, b in edges:
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {i: new if g == old else g for i, g in group.items()}
        found = connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()
        assert len(found) == len(group) and {r.id: r.group_id for r in found} == group
