from __future__ import annotations

import random
import re
import textwrap
from collections import Counter

from cinetally.llm.quality import clean_lines, text_statistics

PROSE = "This is a line of plain prose that ends as it should."


def test_lines_are_judged_one_by_one(spark):
    text = "\n".join(
        [PROSE, "Home | News | Sport | About us.", "Read our Privacy Policy here.", "a heading", "", "odd$$$ marks&&& all%%% over.", "BUY!! IT!! NOW!!", PROSE]
    )
    row = clean_lines(spark.createDataFrame([(1, text, 5)], "doc_id long, text string, lost int")).first()
    assert row.cleaned == f"{PROSE}\n{PROSE}"
    assert not row.accepted or row.lost <= 0.5


def test_documents_that_lose_too_much_go(spark):
    rows = [(1, PROSE), (2, "one | two | three | four"), (3, None), (4, ""), (5, " \n\t"), (6, f"{PROSE}\nshort")]
    found = {r.doc_id: (r.accepted, r.lost) for r in clean_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {k: v[0] for k, v in found.items()} == {1: True, 2: False, 3: False, 4: False, 5: False, 6: True}
    assert found[3][1] == 1.0


def test_statistics_match_a_count_by_hand(spark):
    rng = random.Random(4)
    texts = [None, "", "a", "a b", "a b c", "a a a a a", "x y z x y z", "l\nl\n\nl \n", "é # | b\x0bc\r\n", "w " * 30_000]
    texts += ["".join(rng.choice(["a ", "b ", "c\n", "d# "]) for _ in range(rng.randint(1, 40))) for _ in range(150)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: tuple(r)[2:] for r in text_statistics(docs).collect()}
    for i, text in enumerate(texts):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {p for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for p in range(k, k + 3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        assert found[i] == (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)), text[:80]


def test_no_python_on_the_executors_and_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    judged = text_statistics(clean_lines(docs))
    assert judged.count() == 0
    assert "EvalPython" not in judged._jdf.queryExecution().toString()


def test_wrapped_paragraphs_and_other_scripts_stay(spark):
    words = "The old boats left the harbour early, while the fishermen of Varna talked about the long winter that lay behind them"
    wrapped = "\n".join(textwrap.wrap(f"{words} and about the price of nets. {words}, which nobody missed.", 60))
    texts = {
        wrapped: True,
        f"{wrapped}\n\nHome | News | Sport": True,
        "नमस्ते दुनिया। यह एक अच्छा दिन है।\nहम सब बाहर जाते हैं।": True,
        "ہم گھر جا رہے ہیں۔": True,
        "今天天气很好。我们去公园": True,
        "วันนี้อากาศดีมาก เราไปสวนกัน": True,
        "\n".join(["a short entry", "another entry", "the next entry"]): False,
        "\n".join(["a longer entry in a list that never ends with any mark"] * 3): False,
    }
    rows = clean_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.text: r.accepted for r in rows} == texts
    assert rows[0].cleaned == rows[1].cleaned == wrapped


def plain_lines(text):
    """The lines that stay, by the rules as they read."""
    lines, paragraph, kept = text.split("\n"), [], []
    for i, line in enumerate(lines):
        paragraph.append(line)
        following = lines[i + 1] if i + 1 < len(lines) else ""
        runs_on = len(line) >= 40 and not set("|#") & set(line[-40:]) and line[-1] not in ".!?"
        if runs_on and following[:1].isalnum():
            continue
        ends = re.search(r"[.!?](\s|$)", "\n".join(paragraph))
        for part in paragraph:
            n = len(part)
            fine = ends and part.strip() and part.count("#") * 10 + part.count("|") * 10 <= n and part.count("!!") * 2 * 20 <= n
            bars = part.count("|")
            if fine and (bars < 2 or bars * 40 <= n) and "privacy policy" not in part.lower():
                kept.append(part)
        paragraph = []
    return "\n".join(kept)


def test_line_verdicts_match_a_plain_loop(spark):
    rng = random.Random(9)
    parts = ["word ", "a much longer stretch of running text here ", "end. ", "Stop!! ", "| ", "# ", "\n", "\n", "Privacy Policy ", "x.", "7"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 14))) for _ in range(1500)]
    rows = clean_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for row in rows:
        assert row.cleaned == plain_lines(row.text), row.text
