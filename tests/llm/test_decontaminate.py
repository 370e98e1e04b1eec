from __future__ import annotations

import random

from cinetally.llm.decontaminate import leaked_items, template_members, without_leaks

QUESTION = "A train leaves Paris with 120 people and at 14 km per hour it meets Anna who waits for 120 minutes near the old bridge."
OTHER = QUESTION.replace("Paris", "New York").replace("120", "75").replace("14", "1,900").replace("Anna", "Bob")
MIXED = QUESTION.replace("120 minutes", "80 minutes").replace("14", "3").replace("120 people", "75 people")


def filler(seed, words=80):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(words)) + ". "


def tables(spark):
    items = [(1, QUESTION), (2, filler(99, 20)), (3, "too short"), (4, None), (2, filler(99, 20))]
    docs = [
        (10, filler(1) + QUESTION + " " + filler(2)),
        (11, filler(3) + OTHER + " " + filler(4)),
        (12, filler(5) + QUESTION.replace("meets", "slowly meets") + filler(6)),
        (13, filler(7)),
        (14, None),
        (15, ""),
        (None, filler(99, 20)),
        (17, filler(8) + QUESTION[:50]),
        (10, filler(1) + QUESTION + " " + filler(2)),
        (18, filler(9, 50_000) + filler(99, 20)),
    ]
    return (
        spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, item int"),
        spark.createDataFrame(items, "item_id long, text string"),
    )


def test_verbatim_and_reparameterised_questions(spark):
    docs, items = tables(spark)
    found = {(r.doc_id, r.item_id): r.verbatim for r in leaked_items(docs, items).collect()}
    assert found == {(10, 1): True, (11, 1): False, (12, 1): True, (None, 2): True, (18, 2): True}
    kept = without_leaks(docs, items)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [13, 14, 15, 17]


def test_one_value_for_two_slots_must_stay_one(spark):
    docs = spark.createDataFrame([(1, MIXED)], "doc_id long, text string")
    items = spark.createDataFrame([(1, QUESTION)], "item_id long, text string")
    assert leaked_items(docs, items).count() == 0


def test_a_copy_with_one_of_two_equal_values_edited(spark):
    edited = [QUESTION.replace("120 minutes", "80 minutes"), QUESTION.replace("120 people", "75 people").replace("meets", "slowly meets")]
    docs = spark.createDataFrame([(i, filler(i) + text + " " + filler(9)) for i, text in enumerate(edited)], "doc_id long, text string")
    items = spark.createDataFrame([(1, QUESTION)], "item_id long, text string")
    assert sorted((r.doc_id, r.verbatim) for r in leaked_items(docs, items).collect()) == [(0, False), (1, False)]


def test_scripts_without_spaces(spark):
    questions = [
        "一列火车载着120名乘客离开巴黎，每小时行驶80公里。它什么时候到达里昂？",
        "りんごが12個あります。三人で同じ数ずつ分けると、一人は何個もらえますか。",
        "แม่ซื้อส้มมา 12 ผลแล้วแบ่งให้ลูกสามคนเท่ากันลูกจะได้คนละกี่ผล",
    ]
    items = spark.createDataFrame(list(enumerate(questions)), "item_id long, text string")
    docs = [(i, f"今天天气很好{q}我们去公园วันนี้") for i, q in enumerate(questions)]
    docs += [(3, docs[0][1].replace("120", "75")), (4, "今天天气很好，我们坐火车去公园，每小时都有一班。")]
    found = leaked_items(spark.createDataFrame(docs, "doc_id long, text string"), items).collect()
    assert sorted((r.doc_id, r.item_id, r.verbatim) for r in found) == [(0, 0, True), (1, 1, True), (2, 2, True), (3, 0, False)]


def test_empty_tables(spark):
    docs, items = tables(spark)
    assert leaked_items(docs.limit(0), items).count() == 0
    assert leaked_items(docs, items.limit(0)).count() == 0
    assert without_leaks(docs, items.limit(0)).count() == docs.count()


def test_names_that_open_sentences(spark):
    question = "Tom has 12 apples. Tom gives 3 to Ann. Tom eats 2. How many apples does Tom have left in the end?"
    docs = [
        (1, question.replace("Tom", "Sam").replace("12", "15")),
        (2, question.replace("Tom has", "Sam has")),  # no longer the same person everywhere
        (3, question.replace("How many apples", "So how many apples")),
        (4, "Tom has 12 friends. The boats leave at noon. Ann is not among them. How many days are there in March?"),
    ]
    rows = [(i, filler(i) + text + " " + filler(50 + i)) for i, text in docs]
    items = spark.createDataFrame([(1, question)], "item_id long, text string")
    found = leaked_items(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()
    assert sorted((r.doc_id, r.verbatim) for r in found) == [(1, False), (2, False), (3, True)]


def test_many_items_of_one_template(spark):
    template = "{} buys {} pears and {} plums at the market, then sells {} of them. How many pieces of fruit are left?"
    names = ["Anna", "Bert", "Carla", "Dirk", "Eva"]
    values = [(names[i % 5], i + 10, i + 1000, i + 5000) for i in range(300)]
    items = [(i, template.format(*v)) for i, v in enumerate(values)] + [(900, template.format("Fred", 7, 7, 9999))]
    docs = [(i, filler(i) + template.format(*values[i]) + filler(99 - i)) for i in range(50)]
    docs += [(60, template.format("Gina", 3, 4, 5)), (61, template.format("Gina", 8, 8, 5)), (62, filler(62))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = leaked_items(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()
    # Two templates: in one of them two numbers are equal. Equal numbers may stand for different slots, not the reverse.
    assert {(r.doc_id, r.item_id) for r in found if r.item_id == 0} == {(i, 0) for i in [*range(50), 60, 61]}
    assert {r.doc_id for r in found if r.item_id == 900} <= {61}
    assert all(r.verbatim == (r.doc_id < 50) for r in found if r.item_id == 0)
    members = {r.item_id: r.template_id for r in template_members(benchmark).collect()}
    assert members == {**{i: 0 for i in range(300)}, 900: 900}


def plain_cover(text, item):
    """The share of an item's words in windows of five that a text also has, with words as they are."""
    words, wanted = text.lower().split(), item.lower().split()
    known = {tuple(words[i : i + 5]) for i in range(len(words) - 4)}
    covered = {p for i in range(len(wanted) - 4) if tuple(wanted[i : i + 5]) in known for p in range(i, i + 5)}
    return len(covered) / len(wanted)


def test_plain_copies_by_brute_force(spark):
    rng = random.Random(12)
    items = [(i, filler(500 + i, 25).replace(". ", "")) for i in range(20)]
    docs = []
    for i in range(120):
        words = rng.choice(items)[1].split()
        for _ in range(rng.choice([0, 0, 1, 2])):
            words[rng.randrange(25)] = "zz"
        cut = rng.choice([25, 25, 22, 18])
        docs.append((i, f"{filler(i, 30)} {' '.join(words[:cut])} {filler(900 + i, 30)}"))
    expected = {(d, i) for d, text in docs for i, item in items if plain_cover(text, item) >= 0.8}
    frames = (spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert 20 < len(expected) < 120
    assert {(r.doc_id, r.item_id) for r in leaked_items(*frames).collect()} == expected
