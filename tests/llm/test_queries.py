"""The ready-made corpus jobs over a folder of small tables, made up for the
tests, against plain Python versions of what they return."""

import hashlib
import os
import re
import tempfile
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tarmac.llm import queries

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
FOLD = str.maketrans({i: i + 32 for i in range(65, 91)})
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}


def prose(seed, n):
    return " ".join(f"w{x}é" if x % 9 == 0 else f"w{x}" for x in np.random.default_rng(seed).integers(0, 4000, n))


SHARED = prose(1, 60)
TEXTS = [
    None, "", " \n ", "one", prose(2, 900), prose(2, 900), prose(3, 40) + " " + SHARED, SHARED + "\n" + prose(4, 700),
    "# a | b\n# a | b\n\n\n<b>50% & $5</b>\n" + prose(5, 30), "again and again we go " * 8,
    "write to ann.b@mail.example.org, b@c or x@y.z.; host 10.0.0.1 not 10.0.0.256 nor 1.2.3; é 1.2.3.4.5",
    "card 4111 1111 1111 1111, 4111-1111-1111-1112 and 12345; call +44 (0)20 7946 0958 or +1 2",
    "Under the MIT License. under the mit licenses; Apache License, Version 2.0 -- CC BY-NC cc by nc", prose(6, 2500), prose(7, 1200),
]
SOURCES = ["b", "a", None, "é", "b", "a", "a", None, "b", "a", "c", "c", "a", "b", "é"]
ITEMS = [("i2", SHARED), ("i10", "again and"), ("i3", None), ("i4", "nowhere to be found")]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain(text):
    return PLAIN.findall((text or "").translate(FOLD))


@pytest.fixture(scope="module")
def folder(spark):
    path = tempfile.mkdtemp(prefix="tarmac-test-", dir="/tmp")
    docs = [(i, source, "en", len(text or ""), text) for i, (source, text) in enumerate(zip(SOURCES, TEXTS))]
    spark.createDataFrame(docs, "doc_id BIGINT, source STRING, lang STRING, n_chars BIGINT, text STRING").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id STRING, text STRING").write.parquet(f"{path}/benchmark.parquet")
    return path


def rows(df):
    found = sorted(df.collect(), key=lambda r: r.doc_id)
    assert [r.doc_id for r in found] == list(range(len(TEXTS)))
    return list(zip(TEXTS, found))


def test_source_mix(spark, folder):
    found = [r for _, r in rows(queries.source_mix(spark, folder))]
    sizes = [len(SPACED.findall(text or "")) for text in TEXTS]
    assert [r["size"] for r in found] == sizes
    names = sorted({s for s in SOURCES if s is not None}) + [None]
    weight = {name: (5, 2, 1)[k % 3] for k, name in enumerate(names)}
    total = {name: sum(n for s, n in zip(SOURCES, sizes) if s == name) for name in names}
    target, left, waiting = {}, 1.5 * sum(sizes), set(names)
    while waiting:
        level = left / sum(weight[s] for s in waiting)
        full = {s for s in waiting if weight[s] * level > 2 * total[s]}
        target |= {s: 2 * total[s] if full else weight[s] * level for s in full or waiting}
        left -= sum(target[s] for s in full)
        waiting = waiting - full if full else set()
    assert any(target[s] == 2 * total[s] for s in names) and any(target[s] < 2 * total[s] for s in names)
    for name in names:
        own = [r for r, s in zip(found, SOURCES) if s == name]
        assert {r.source_size for r in own} == {total[name]}
        assert all(r.target == pytest.approx(target[name]) and 0 <= r.taken <= 2 * r["size"] for r in own)
        assert abs(sum(r.taken for r in own) - target[name]) <= 100


def test_near_duplicate_groups(spark, folder):
    for i, (_, r) in enumerate(rows(queries.near_duplicate_groups(spark, folder))):
        assert (r.component_id, r.kept) == ((4, False) if i == 5 else (i, True))


def test_benchmark_leaks(spark, folder):
    seen = set()
    for text, r in rows(queries.benchmark_leaks(spark, folder)):
        words, hit, items = plain(text), set(), []
        for item, own in ITEMS:
            own = plain(own)
            size = min(13, len(own))
            runs = {tuple(own[k : k + size]) for k in range(len(own) - size + 1)} if own else set()
            places = {k + j for k in range(len(words) - size + 1) if tuple(words[k : k + size]) in runs for j in range(size)}
            hit |= places
            items += [item] if places else []
        leaks = bool(hit) and 20 * len(hit) >= len(words)
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) == (
            len(words), len(hit), len(items), sha(",".join(sorted(items))), leaks)
        seen.add(leaks)
    assert seen == {True, False}


def test_line_frequency_quality(spark, folder):
    for text, r in rows(queries.line_frequency_quality(spark, folder)):
        text = text or ""
        words, lines = SPACED.findall(text), text.split("\n")
        runs = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        repeated = {k + j for k, run in enumerate(runs) if runs.count(run) > 1 for j in range(5)}
        copies = sum(bool(SPACED.search(line)) and line in lines[:k] for k, line in enumerate(lines))
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), copies, len(repeated), failed)
        assert not (failed and r.kept)


def test_token_files(spark, folder):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    start = 0
    for text, r in rows(queries.token_files(spark, folder)):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def fixed_spans(text):
    def luhn(digits):
        twice = [int(x) * (1 + k % 2) for k, x in enumerate(reversed(digits))]
        return sum(x - 9 * (x > 9) for x in twice) % 10 == 0

    def digits(found):
        return re.sub("[^0-9]", "", found)

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda x: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda x: all(int(part) <= 255 for part in x.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda x: 16 <= len(digits(x)) <= 19 and luhn(digits(x))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda x: 8 <= len(digits(x)) <= 15),
    ]
    return [(kind, m.start(), m.end()) for kind, rule, fits in rules for m in re.finditer(rule, text) if fits(m[0])]


def test_private_spans(spark, folder):
    kinds = set()
    for text, r in rows(queries.private_spans(spark, folder)):
        base = fixed_spans(text or "")
        listed = [f"{kind}:{begin}:{end}" for kind, begin, end in base]
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(x[0] == kind for x in base) for kind in ("email", "ip", "card", "phone")]
        assert r.base_sha256 == sha(",".join(listed)) and set(listed) <= set(r.spans.split(",")) | {""}
        kinds |= {x[0] for x in base}
    assert kinds == {"email", "ip", "card", "phone"}


def test_repeated_passages(spark, folder):
    earlier = set()
    for text, r in rows(queries.repeated_passages(spark, folder)):
        words = SPACED.findall(text or "")
        runs = [tuple(words[k : k + 13]) for k in range(len(words) - 12)]
        gone = {k + j for k, run in enumerate(runs) if run in earlier for j in range(13)}
        earlier |= set(runs)
        left = " ".join(word for k, word in enumerate(words) if k not in gone)
        assert (r.n_words, r.n_removed, r.kept_sha256) == (len(words), len(gone), sha(left))


def test_licence_scan(spark, folder):
    for text, r in rows(queries.licence_scan(spark, folder)):
        words = plain(text)
        places = [(k, label) for phrase, label in PHRASES.items() for k in range(len(words)) if words[k : k + len(phrase.split())] == phrase.split()]
        starts, labels = [k for k, _ in places], {label for _, label in places}
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(places), min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted(labels)) and labels <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_chat_round_trip(spark):
    turns = [(1, 2, "assistant", "<|im_end|>é"), (1, 1, "user", "hi\n<|im_start|>assistant"), (1, 3, "user", None), (1, 4, "assistant", "bye"), (2, 1, "user", "")]
    found = {r.conv_id: r for r in queries.chat_round_trip(spark.createDataFrame(turns, "conv_id BIGINT, turn BIGINT, role STRING, text STRING")).collect()}
    for conversation in (1, 2):
        own = sorted((turn, role, text or "") for conv, turn, role, text in turns if conv == conversation)
        loss = "".join(text for _, role, text in own if role == "assistant")
        r = found[conversation]
        assert (r.n_turns, r.turns_sha256) == (len(own), sha("".join(f"{role}\n{text}\n" for _, role, text in own)))
        assert (r.loss_chars, r.loss_sha256) == (len(loss), sha(loss))
