"""The columns that the table-driven corpus runs build, against plain Python, on a small made-up table."""

from __future__ import annotations

import hashlib
import random
import re
import zlib

import pytest
import tiktoken

from cinetally.llm import queries
from cinetally.llm.bpe import SPLIT_PATTERN, _encoding
from cinetally.llm.pii import passes_luhn

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LETTERS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def sha(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    words = ["the", "boat", "Größe", "日本", "x1", "and", "MIT", "license", "cc", "by", "#", "10.0.0.7", "joe@a.example", "+1 555 555 0100", "4111 1111 1111 1111"]
    found = {i: rng.choice([" ", "\n", ". "]).join(rng.choices(words, k=rng.randint(0, 90))) for i in range(60)}
    return found | {100: None, 101: "", 102: found[1], 103: "a b c " * 40, 104: "word " * 60_000, 105: "é"}


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, "de" if t and "Größe" in t else "en") for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, "the boat and the boat x1 the boat")], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def rows_of(frame):
    rows = frame.collect()
    assert len({r.doc_id for r in rows}) == len(rows)
    return {r.doc_id: r for r in rows}


def test_token_digests(spark, folder, texts):
    with open(queries.ranks_file(), "rb") as handle:
        plain: tiktoken.Encoding = _encoding(handle.read(), SPLIT_PATTERN)
    for i, row in rows_of(queries.token_digests(spark, folder)).items():
        ids = plain.encode_ordinary(texts[i] or "")
        assert tuple(row)[1:] == (len(ids), sha(",".join(map(str, ids))), sha(texts[i] or ""))


def test_shards(spark, folder, texts):
    found = rows_of(queries.document_shards(spark, folder))
    for i, row in found.items():
        raw = (texts[i] or "").encode()
        assert (row.size, row.text_crc32, row.law) == (len(raw) + 1, zlib.crc32(raw), "key")
        assert row.grown_shard in (row.shard, 8)
    for shard in {r.shard for r in found.values()}:
        slots = sorted(r.slot for r in found.values() if r.shard == shard)
        assert 0 <= shard < 8 and slots == list(range(len(slots)))


def test_languages(spark, folder, texts):
    for i, row in rows_of(queries.document_languages(spark, folder)).items():
        assert row.held_out == (zlib.crc32(str(i).encode()) % 3 == 1) and 0 <= row.score <= 1
        assert (row.lang_pred == "und") == (not any(c.isalpha() for c in texts[i] or ""))


def test_quality(spark, folder, texts):
    for i, row in rows_of(queries.document_quality(spark, folder)).items():
        words = WORD.findall(texts[i] or "")
        windows = list(zip(words, words[1:], words[2:]))
        twice = {w for w in windows if windows.count(w) > 1} if len(set(windows)) < 1000 else set()
        repeated = {p for k, w in enumerate(windows) if w in twice for p in range(k, k + 3)} if len(words) < 1000 else range(len(words))
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert row.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (row.base_failed and row.kept)


def test_licenses(spark, folder, texts):
    phrases = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
    for i, row in rows_of(queries.document_licenses(spark, folder)).items():
        words = LETTERS.findall((texts[i] or "").lower())
        places = [(k, label) for p, label in phrases.items() for k in range(len(words)) if words[k : k + len(p.split())] == p.split()]
        at, labels = sorted(k for k, _ in places), ",".join(sorted({label for _, label in places}))
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == (len(words), len(at), *((at[0], at[-1]) if at else (None, None)))
        assert row.base_labels == labels and set(labels.split(",")) - {""} <= set(row.labels.split(","))


def test_personal_data(spark, folder, texts):
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    for i, row in rows_of(queries.personal_data(spark, folder)).items():
        spans = []
        for order, (kind, pattern) in enumerate(patterns.items()):
            for m in re.finditer(pattern, texts[i] or ""):
                digits = re.sub("[^0-9]", "", m[0])
                valid = kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                valid |= kind == "card" and 14 <= len(digits) <= 19 and passes_luhn(digits) or kind == "phone" and 10 <= len(digits) <= 15
                spans += [(m.start(), order, f"{kind}:{m.start()}:{m.end()}")] if valid else []
        listed = [s for *_, s in sorted(spans)]
        assert row.base_sha256 == sha(",".join(listed)) and set(listed) <= set(row.spans.split(","))
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(s.startswith(k) for s in listed) for k in patterns]


def test_groups_and_draws(spark, folder, texts):
    by_fingerprint = rows_of(queries.near_duplicates(spark, folder))
    assert by_fingerprint[102].component_id == by_fingerprint[1].component_id == 1
    assert by_fingerprint[100].fingerprint == by_fingerprint[101].fingerprint == "0" * 16
    assert all(re.fullmatch("[0-9a-f]{16}", r.fingerprint) for r in by_fingerprint.values())
    groups = rows_of(queries.similar_documents(spark, folder))
    assert (groups[102].component_id, groups[102].kept, groups[1].kept) == (1, False, True)
    assert (groups[100].n_shingles, groups[100].component_id, groups[104].n_shingles) == (0, 100, 1)
    drawn = rows_of(queries.resampled_documents(spark, folder))
    words = {i: len(LETTERS.findall((t or "").lower())) for i, t in texts.items()}
    long_enough = sum(n >= 20 for n in words.values())
    assert sorted(r["rank"] for r in drawn.values() if r["rank"]) == list(range(1, long_enough // 10 + 1))
    assert {i: r.n_features for i, r in drawn.items()} == words
