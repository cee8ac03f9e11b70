"""Near copies, spelling variants and the manifest against plain models. All texts are made up for the tests."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from basketry.llm import merkle, near_copies, spelling
from basketry.llm.text import mix


def components(nodes, linked):
    """The smallest node that each one reaches."""
    low = {n: n for n in nodes}
    while True:
        new = {a: min([low[a], *(low[b] for b in nodes if linked(a, b))]) for a in nodes}
        if new == low:
            return low
        low = new


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


@pytest.fixture(scope="module")
def similar_texts():
    rng = random.Random(21)
    texts = [None, "", " \t\n", "one", "One", "one two", "word " * 3000, "b " * 4]
    for size in (5, 45, 70, 70, 400):
        text = rng.choices([f"w{i}" for i in range(300)], k=size)
        for _ in range(12):
            text = list(text)
            text[rng.randrange(size)] = f"new{rng.randrange(9)}"
            texts.append(" ".join(text))
        texts.append(texts[-1].upper())
    return texts


@pytest.mark.parametrize("part", [near_copies.PART, 150])
def test_near_copies_equal_brute_force(spark, similar_texts, monkeypatch, part):
    monkeypatch.setattr(near_copies, "PART", part)
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(similar_texts)], "doc_id long, text string, set_key string, id int")
    sets = {i: shingles(t) for i, t in enumerate(similar_texts)}
    similar = lambda a, b: bool(sets[a]) and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])
    low = components(list(sets), similar)
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_copies.group_near_copies(docs).collect()}
    assert found == {i: (len(s), low[i], low[i] == i) for i, s in sets.items()}
    assert near_copies.group_near_copies(docs.limit(0)).count() == 0


def test_rows_that_repeat_an_id_are_one_component(spark):
    rows = [("b", "one two three four"), ("a", "five six seven"), ("a", "one two three four"), ("c", "FIVE six seven"), ("c", "FIVE six seven")]
    found = near_copies.group_near_copies(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert len(found) == 5 and {r.component_id for r in found} == {"a"}


def test_signatures_follow_the_permutations_and_estimate_similarity():
    rng = np.random.default_rng(22)
    places, items = 16, mix(np.arange(1, 40, dtype=np.uint64))
    expected = np.full(places, np.iinfo(np.uint64).max, dtype=np.uint64)
    for item in items:
        order = list(range(places))
        for rank in range(places):
            value = int(mix(np.array([item]) + np.uint64((rank + 1) * 0x9E3779B97F4A7C15 % 2**64))[0])
            drawn = rank + ((value & 0xFFFFFFFF) * (places - rank) >> 32)
            order[rank], order[drawn] = order[drawn], order[rank]
            expected[order[rank]] = min(expected[order[rank]], np.uint64(rank << 32 | value >> 32))
    assert (near_copies.signatures([items, items[:3]], places)[0] == expected).all()
    errors = []
    for _ in range(60):
        items = rng.integers(0, 2**63, 60).astype(np.uint64)
        a, b = near_copies.signatures([items[:45], items[15:]])
        errors.append((a == b).mean() - 0.5)
    # Independent hashes would spread by 0.05.
    assert abs(np.mean(errors)) < 0.02 and np.std(errors) < 0.045


def test_spellings_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(spelling, "CELL", 40)
    rng = random.Random(23)
    words = Counter({"".join(rng.choices("abé", k=rng.choice([6, 6, 7, 8]))): rng.choice([1, 4, 5, 6, 40, 300, 2000]) for _ in range(400)})
    words.update({"short": 50, "mississippi" * 9: 7, "mississippi" * 9 + "s": 90})
    rows = [(w, 1) for w, n in words.items() for _ in range(n)] + [(None, 1)]
    rows = spark.createDataFrame(rows, "word string, n int")
    known = {w: n for w, n in words.items() if len(w) >= 6 and n >= 5}

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        short, long = sorted((a, b), key=len)
        return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))

    expected, form = {}, {}
    for word, n in known.items():
        others = [w for w in known if near(word, w)]
        best = min(others, key=lambda w: (-known[w], w), default=None)
        form[word] = best if best and known[best] >= 5 * n else None
        expected[word] = [form[word], word, n, len(others), known.get(form[word])]
    for word, row in expected.items():
        while form[row[1]]:
            row[1] = form[row[1]]
    found = {r.word: [r.form, r.root, r.n, r.n_near, r.form_n] for r in spelling.group_spellings(rows).collect()}
    assert found == expected and any(form[f] for f in form.values() if f)
    assert spelling.group_spellings(rows.limit(0)).count() == 0


def test_manifest_equals_a_plain_hash_tree(spark):
    digest = lambda parts: hashlib.sha256("".join(parts).encode()).hexdigest()
    written = lambda value: "-" if value is None else f"{len(str(value).encode())}:{value}"
    langs = ["en"] * (merkle.WIDTH**merkle.LEVELS + 90) + [None] * 9 + ["é"] + ["de"] * 8
    rows = [(i, None if i % 5 else "web", lang, i if i % 3 else None, [None, "", "Text é", "text"][i % 4]) for i, lang in enumerate(langs)]
    received = [text.lower() if text and i % 3 == 0 else text for i, *_, text in rows]
    docs = spark.createDataFrame([(*r, t, "x") for r, t in zip(rows, received)], "doc_id long, source string, lang string, n_chars long, text string, received string, tree string")

    def levels(nodes):
        out = [nodes]
        while len(out[-1]) > 1:
            out.append([digest(out[-1][i : i + 8]) for i in range(0, len(out[-1]), 8)])
        return out

    trees = defaultdict(list)
    for i, lang in enumerate(langs):
        trees[lang].append(i)
    names = sorted(trees, key=lambda lang: (lang is not None, lang or ""))
    built = {lang: levels([digest(map(written, rows[i])) for i in trees[lang]]) for lang in names}
    above = levels([built[lang][-1][0] for lang in names])
    expected = {}
    for place, lang in enumerate(names):
        for at, i in enumerate(trees[lang]):
            node, siblings = digest(map(written, (*rows[i][:4], received[i]))), []
            for tree, k in ((built[lang], at), (above, place)):
                for nodes in tree[:-1]:
                    run, slot = nodes[k // 8 * 8 : k // 8 * 8 + 8], k % 8
                    siblings += run[:slot] + run[slot + 1 :]
                    node, k = digest([*run[:slot], node, *run[slot + 1 :]]), k // 8
            root = above[-1][0]
            expected[i] = (built[lang][0][at], built[lang][-1][0], root, digest(siblings), node, node == root)
    found = {r.doc_id: tuple(r)[1:] for r in merkle.verify_documents(docs, "received").collect()}
    assert found == expected and 0 < sum(not r[-1] for r in found.values()) < len(rows)
    assert merkle.verify_documents(docs.limit(0)).count() == 0
    same = merkle.verify_documents(docs.union(docs)).collect()
    assert len(same) == 2 * len(rows) and all(r.verified for r in same)
