"""Jobs that compare documents with each other or store them, and the whole pipeline. All texts are made up for the tests."""

import base64
import hashlib
import random
from collections import defaultdict

import pytest

import corpus_pipeline
from basketry.llm import decontamination, ngram_join, warc
from basketry.session import new_run_folder


def words(rng, count):
    return [rng.choice("abcdefgh") + str(rng.randrange(90)) for _ in range(count)]


def edited(rng, text, changes):
    out = list(text)
    for _ in range(changes):
        out[rng.randrange(len(out))] = "new" + str(rng.randrange(999))
    return out


def shingles(text):
    text = (text or "").lower().split()
    return {tuple(text[i : i + 5]) for i in range(max(1, len(text) - 4))} if text else set()


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    out = []
    for _ in range(12):
        base = words(rng, rng.choice([3, 40, 150]))
        out += [" ".join(edited(rng, base, rng.randrange(4))) for _ in range(4)] + [" ".join(base)] * 2
    return list(enumerate([*out, None, "", " ", "one", "One"]))


def test_join_equals_brute_force(spark, rows, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK", 3)
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, class_id int")
    sets = {i: shingles(t) for i, t in rows}
    links = defaultdict(set)
    for i, a in sets.items():
        for j, b in sets.items():
            if i != j and a and b and len(a & b) >= 0.8 * len(a | b):
                links[i].add(j)

    def group(i):
        seen, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        return min(seen)

    found = {r.doc_id: (r.class_id, r.n_links) for r in ngram_join.similar_documents(docs).collect()}
    assert found == {i: (group(i), len(links[i])) for i in sets}
    assert ngram_join.similar_documents(docs.limit(0)).count() == 0


def test_copies_without_words_form_a_class(spark):
    texts = ["-----", "\U0001f600 !", "-----", "----", "\U0001f600 !", "-----", "", "", None, None]
    found = ngram_join.similar_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [(r.class_id, r.copy_of, r.n_links) for r in found.orderBy("doc_id").collect()] == [
        *[(0, 0, 2), (1, 1, 1), (0, 0, 2), (3, 3, 0), (1, 1, 1), (0, 0, 2)],
        *[(i, i, 0) for i in range(6, 10)],
    ]


def test_leaks(spark):
    rng = random.Random(9)
    items = {i: words(rng, 14 + 20 * i) for i in range(4)}
    texts = {i: words(rng, 50) + items[i] + words(rng, 9) for i in items}
    texts[10] = words(rng, 5) + edited(rng, items[3], 1) + items[0]
    texts[11] = items[3][:40]
    docs = [(i, " ".join(t)) for i, t in texts.items()] + [(20, None), (21, ""), (0, " ".join(texts[0]))]
    found = decontamination.find_leaks(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame([(i, " ".join(t)) for i, t in items.items()] + [(8, None), (9, "too short")], "item_id long, text string"),
    ).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 0), (1, 1), (2, 2), (3, 3), (10, 3), (10, 0)}
    assert all(r.start == 50 and r.similarity == 1 for r in found if r.doc_id < 10)


def test_leaks_with_one_rewritten_run(spark):
    rng = random.Random(13)
    items, texts = {}, {}
    for i in range(300):
        items[i] = [f"w{i}x{k}" for k in range(rng.randrange(100, 500))]
        # As many new words in a row as a similarity of 0.8 allows.
        count = len(items[i]) - 4
        run = count // 9 - 4
        at = rng.randrange(5, len(items[i]) - run - 5)
        texts[i] = words(rng, 20) + items[i][:at] + [f"new{i}x{k}" for k in range(run)] + items[i][at + run :]
    frame = lambda rows, name: spark.createDataFrame([(i, " ".join(t)) for i, t in rows.items()], f"{name} long, text string")
    found = decontamination.find_leaks(frame(texts, "doc_id"), frame(items, "item_id")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i) for i in items}


def test_leaks_equal_brute_force(spark):
    rng = random.Random(15)
    shared = [words(rng, 60) for _ in range(2)]
    items = {i: words(rng, rng.choice([5, 9, 14, 30, 60, 130])) for i in range(60)}
    # Some items hold a passage of others; some texts replace one passage by another, or insert, drop and rewrite words.
    items |= {i: words(rng, 150) + shared[i % 2] + words(rng, 60) for i in range(60, 75)}
    texts = {}
    for i, item in items.items():
        text = list(item)
        if i >= 60:
            text[150:210] = shared[(i + 1) % 2]
        for _ in range(rng.randrange(3)):
            at = rng.randrange(len(text))
            text[at : at + rng.randrange(3)] = words(rng, rng.randrange(3))
        texts[i] = words(rng, rng.randrange(30)) + text + words(rng, 200)
    runs = lambda text: {tuple(text[k : k + 5]) for k in range(len(text) - 4)}
    held = {i: runs(item) for i, item in items.items()}
    count = defaultdict(int)
    for item in held.values():
        for run in item:
            count[run] += 1
    weigh = lambda some: sum(1 / max(count.get(run, 0), 1) for run in some)
    expected = {}
    for d, text in texts.items():
        every = runs(text)
        for i, item in held.items():
            if weigh(every & item) >= 0.8 * weigh(item):
                windows = [runs(text[k : k + len(items[i])]) for k in range(len(text) - len(items[i]) + 1)]
                best = max(weigh(w & item) / weigh(w | item) for w in windows)
                if best >= 0.8:
                    expected[d, i] = best
    frame = lambda rows, name: spark.createDataFrame([(i, " ".join(t), 1.0) for i, t in rows.items()], f"{name} long, text string, weight double")
    docs, benchmark = frame(texts, "doc_id"), frame(items, "item_id")
    found = {(r.doc_id, r.item_id): r.similarity for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert found.keys() == expected.keys() and len(found) > 40 and any(i >= 60 for i, _ in found)
    assert all(found[k] == pytest.approx(v) for k, v in expected.items())
    assert decontamination.find_leaks(docs.limit(0), benchmark).count() == decontamination.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_archives_give_back_every_page(spark):
    rng = random.Random(10)
    pages = [(i, f"http://host/{i} a\n", "<p>" + " ".join(words(rng, 200))) for i in range(300)]
    # Ids that a double cannot hold.
    pages += [(2**60 + 1, "u", "twice"), (2**60 + 3, "u", "twice"), (1000, None, None), (1001, "u", ""), (1002, "u", pages[5][2]), (1003, "u", "é" * 100_000)]
    table = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, payload string").coalesce(2)
    manifest = warc.write_archives(table, new_run_folder(spark, "test"))
    with open(manifest.first().archive.removeprefix("file:"), "rb") as archive:
        assert int.from_bytes(archive.read(4), "little") == warc.DICTIONARY_FRAME
    found = {r.page_id: r for r in warc.read_archives(manifest).collect()}
    assert len(found) == len(pages)
    holder = {html or "": page_id for page_id, _, html in sorted(pages)}
    for page_id, _, html in pages:
        data, row = (html or "").encode(), found[page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        first = holder[html or ""]
        assert (row.record_type, row.refers_to) == (("response", None) if first == page_id else ("revisit", first))
        assert row.payload is None if row.refers_to else bytes(row.payload) == data
    assert warc.archive_pages(table.limit(0), new_run_folder(spark, "test")).count() == 0


@pytest.fixture(scope="module")
def collection(spark):
    """A folder of small tables, and which documents each stage has to drop. The credential is made up."""
    rng = random.Random(14)
    text = lambda size: " ".join(words(rng, size))
    item, copied = text(30), text(60)
    docs = {i: text(40) + (" blockhead" if i % 4 == 0 else "") for i in range(400)}
    docs |= {1001: copied, 1002: copied + " end", 1003: copied, 1004: f"{text(9)} {item} {text(9)}"}
    docs |= {1005: "My password = hunter2hunter2 is é.", 1006: None, 1007: "", 1008: " \n"}
    root = new_run_folder(spark, "collection")
    rows = [(i, t, "en", None, len(t or ""), i, "x", "y") for i, t in docs.items()]
    columns = "doc_id long, text string, lang string, source string, n_chars long, secrets long, _kinds string, score string"
    spark.createDataFrame(rows, columns).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    dropped = {"toxicity": set(range(0, 400, 4)), "near_duplicates": {1002, 1003}, "benchmark_leaks": {1004}, "secrets": set(), "tokens": set()}
    return root, docs, dropped


def test_each_stage_drops_and_changes_what_it_should(spark, collection):
    root, texts, dropped = collection
    docs = spark.read.parquet(f"{root}/documents.parquet")
    rows, columns = {r.doc_id: r for r in docs.collect()}, docs.columns
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, docs, root)
        found = {r.doc_id: r for r in kept.collect()}
        assert found.keys() == rows.keys() - dropped[name], name
        if name == "tokens":
            assert all((r.n_tokens > 0) == bool(texts[i]) for i, r in found.items())
            continue
        assert kept.columns == columns
        changed = {i for i, r in found.items() if r != rows[i]}
        assert changed == ({1005} if name == "secrets" else set()), name
        if name == "secrets":
            assert found[1005].text == "My [SECRET] is é." and found[1005].n_chars == 17 and found[1005].secrets == 1005
        docs, rows = spark.createDataFrame(list(found.values()), docs.schema), found


def test_stages_take_empty_tables(spark, collection):
    root = collection[0]
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, spark.read.parquet(f"{root}/documents.parquet").limit(0), root).count() == 0
