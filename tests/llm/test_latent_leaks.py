"""Leaks planted in made-up texts, subsequences against the usual table, and odd rows."""

import random

from eventide.llm import latent_leaks

DRAW = random.Random(5)
VOCABULARY = ["".join(DRAW.choice("abcdefgé") for _ in range(DRAW.randrange(2, 7))) for _ in range(3000)]


def prose(words: int) -> str:
    return " ".join(DRAW.choice(VOCABULARY) for _ in range(words))


def subsequence(a: list, b: list) -> int:
    row = [0] * (len(b) + 1)
    for x in a:
        row, before = [0], row
        for j, y in enumerate(b):
            row.append(before[j] + 1 if x == y else max(before[j + 1], row[j]))
    return row[-1]


def test_common_subsequence():
    for _ in range(200):
        a, b = ([DRAW.randrange(6) for _ in range(DRAW.randrange(1, 20))] for _ in range(2))
        assert latent_leaks.common(latent_leaks._masks(a), b).bit_count() == len(a) - subsequence(a, b)


def test_hashes_depend_on_words_alone():
    hashes, text_of = latent_leaks.hashed_words(["One, TWO  one", "", "two\nÉté!", "été"])
    assert text_of.tolist() == [0, 0, 0, 2, 2, 3]
    assert hashes[0] == hashes[2] and hashes[1] == hashes[3] and hashes[4] == hashes[5] and len(set(hashes.tolist())) == 3


def test_copies_and_paraphrases(spark):
    items = {i: f"{prose(25)}. {prose(8)}." for i in range(30)}
    docs, expected = {i: prose(DRAW.randrange(400)) for i in range(300)}, set()
    for i, text in items.items():
        words = text.split()
        if i % 3 == 1:  # every fifth word of the question is another
            words = [prose(1) if k < 25 and k % 5 == 2 else w for k, w in enumerate(words)]
        if i % 3 == 2:  # nearly all words are others
            words = [w if k % 5 == 2 else prose(1) for k, w in enumerate(words)]
        else:
            expected.add((1000 + i, i))
        docs[1000 + i] = f"{prose(90 + i)} {' '.join(words).upper()} {prose(50)}"
    docs[2000] = "word " * 300_000 + items[0] + " word" * 1000
    expected.add((2000, 0))
    found = latent_leaks.leaked_items(spark.createDataFrame(list(docs.items()), "doc_id long, text string"), spark.createDataFrame(list(items.items()), "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected


def test_odd_rows(spark):
    text = "one two three four five six seven eight nine. ten"
    docs = spark.createDataFrame([(1, text, "x"), (1, text, "x"), (None, None, None), (2, "", None)], "doc_id long, text string, item_id string")
    items = spark.createDataFrame([(7, text), (7, text), (8, "one two"), (9, None), (None, "")], "item_id long, text string")
    found = latent_leaks.with_leaks(docs, items)
    assert found.columns == [*docs.columns, "leaks"]
    assert sorted((r.doc_id or 0, [x.item_id for x in r.leaks]) for r in found.collect()) == [(0, []), (1, [7]), (1, [7]), (2, [])]
    assert latent_leaks.leaked_items(docs.limit(0), items).collect() == []
    assert latent_leaks.leaked_items(docs, items.limit(0)).collect() == []


def test_short_items_word_for_word(spark):
    docs = {1: "so: Which river IS it, then", 2: "which river was it", 3: "which river", 4: "is it here", 5: "which river is it " * 3}
    items = {1: "Which river is it?", 2: "which river is it", 3: "river is", 4: "what is the name of it now"}
    found = latent_leaks.leaked_items(spark.createDataFrame(list(docs.items()), "doc_id long, text string"), spark.createDataFrame(list(items.items()), "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.share) for r in found.collect()} == {(d, i, 1.0) for d in (1, 5) for i in (1, 2)}


def test_paraphrases_against_brute_force(spark):
    draw = random.Random(11)
    items = {i: f"{prose(draw.randrange(8, 40))}. {prose(6)}." for i in range(60)}
    docs, expected = {}, set()
    for kept in (0.62, 0.7, 0.78):
        for i, text in items.items():
            question, answer, _ = text.split(".")
            changed = " ".join(w if draw.random() < kept else prose(1) for w in question.split())
            doc_id = len(docs)
            docs[doc_id] = f"{prose(draw.randrange(60, 90))} {changed}{answer} {prose(60)}"
            words, item = docs[doc_id].split(), text.replace(".", "").split()
            if subsequence(item, words) >= 0.6 * len(item):
                expected.add((doc_id, i))
    found = latent_leaks.leaked_items(spark.createDataFrame(list(docs.items()), "doc_id long, text string"), spark.createDataFrame(list(items.items()), "item_id long, text string"))
    found = {(r.doc_id, r.item_id) for r in found.collect()}
    assert found <= expected and len(expected) > 100 and len(found) >= 0.9 * len(expected)
