"""Corpus operators against brute-force versions on small, made-up texts."""

import os
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import deduplicate
from tarmac.llm.chat import format_conversations, read_back
from tarmac.llm.leaks import benchmark_hits, remove_leaks
from tarmac.llm.licences import NOTICES, licence_notices
from tarmac.llm.mixing import draw_mix, mix_sources
from tarmac.llm.near_duplicates import _confirmed, _open_units, _signatures, keep_one_of_each, near_duplicates
from tarmac.llm.passages import remove_repeated_passages
from tarmac.llm.personal_data import personal_data, reliabilities
from tarmac.llm.quality import clean_documents, quality_rules
from tarmac.llm.resampling import resample
from tarmac.llm.running import running_totals
from tarmac.llm.tables import own_dir
from tarmac.llm.token_files import PieceEncoder, read_token_files, write_token_files

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
FOLD = str.maketrans({i: i + 32 for i in range(65, 91)})


def prose(seed, n):
    return [f"w{x}é" if x % 7 == 0 else f"w{x}" for x in np.random.default_rng(seed).integers(0, 5000, n)]


@pytest.fixture(scope="module")
def texts():
    """Invented documents: copies, near copies, shared passages, odd texts."""
    base, shared = prose(1, 120), prose(2, 40)
    out = [None, "", " \n\t ", "One", "one", "a b c d", "A b  c\nd", " ".join(base), " ".join(base).upper().lower(), " ".join(prose(3, 30000))]
    for k in range(12):
        near = list(base)
        near[10 * k % 120] = f"edit{k}"
        out.append(" ".join(near))
    for k in range(6):
        out.append(" ".join(prose(10 + k, 50) + shared[k:] + prose(30 + k, 30)))
    return out + ["x " * 200, "same line here\n" * 20]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The documents, with extra columns named as the operators' own."""
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 3}", "mine", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id BIGINT, text STRING, source STRING, row STRING, n_words INT")


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.filter("false")


@pytest.mark.parametrize("common", [1, 1000])
def test_repeated_passages(docs, texts, nothing, common):
    """Windows held by many documents take a way of their own; with
    ``common=1`` most do."""
    got = {r.doc_id: r for r in remove_repeated_passages(docs.coalesce(2), cells=1 << 21, common=common).collect()}
    first = {}
    for i, text in enumerate(texts):
        words = SPACED.findall(text or "")
        runs = [tuple(words[k : k + 13]) for k in range(len(words) - 12)]
        gone = {k + j for k, run in enumerate(runs) if first.get(run, i) < i for j in range(13)}
        for run in runs:
            first.setdefault(run, i)
        left = " ".join(w for k, w in enumerate(words) if k not in gone)
        assert (got[i].n_words, got[i].n_removed, got[i].text) == (len(words), len(gone), left)
    assert remove_repeated_passages(nothing, cells=1 << 21).count() == 0


def test_repeated_passages_of_rows_that_share_an_id(spark):
    """Made-up rows: each loses what a smaller id has, not what its namesake loses."""
    shared, own = prose(1, 20), prose(2, 50)
    rows = [(1, shared), (2, own + shared), (2, prose(3, 4)), (2, shared), (2, shared), (3, own), (None, shared)]
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in rows], "doc_id BIGINT, text STRING")
    got = remove_repeated_passages(docs, cells=1 << 21).select("doc_id", "n_words", "n_removed").collect()
    assert sorted((r[0] or 0, r[1], r[2]) for r in got) == [
        (0, 20, 0), (1, 20, 0), (2, 4, 0), (2, 20, 20), (2, 20, 20), (2, 70, 20), (3, 50, 50)]


@pytest.mark.parametrize("block_documents", [1, 4, 4096])
def test_near_duplicates(docs, texts, nothing, block_documents):
    got = {r.doc_id: r for r in near_duplicates(docs, block_documents=block_documents).collect()}
    sets = []
    for text in texts:
        words = SPACED.findall((text or "").translate(FOLD))
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    least = list(range(len(texts)))
    for _ in texts:
        for a, b in combinations(range(len(texts)), 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                least[a] = least[b] = min(least[a], least[b])
    assert [(got[i].n_shingles, got[i].component_id) for i in range(len(texts))] == [(len(s), c) for s, c in zip(sets, least)]
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(least)
    assert near_duplicates(nothing).count() == 0


def test_near_copies_of_one_text_are_not_compared_all_with_all(spark):
    """Made-up near copies: once they are one group, no bucket is open."""
    base = prose(4, 300)
    rows = [(k, " ".join(base[:k] + [f"edit{k}"] + base[k + 1 :])) for k in range(60)]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING")
    large = _signatures(docs, 85, 5).withColumnRenamed("doc_id", "id").select("id", "n_shingles", "buckets")

    def parts(shingles, documents):
        return F.ceil(documents / 4)

    one = spark.range(60).select("id", F.lit(0).cast("long").alias("component"))
    assert _open_units(large, one, parts).count() == 0
    apart = _open_units(large, one.filter("id != 7"), parts)
    assert apart.filter("low > 0").count() == 0 and apart.filter("doc_id = 7").count() > 0
    assert {r.component_id for r in near_duplicates(docs, block_documents=4).collect()} == {0}


@pytest.mark.parametrize("block_documents", [4, 4096])
def test_only_texts_with_a_family_are_compared(spark, monkeypatch, block_documents):
    """Made-up texts: near copies of one, and others that are like none."""
    given = []

    def confirmed(docs, *rest):
        given.append({r.doc_id for r in docs.collect()})
        return _confirmed(docs, *rest)

    monkeypatch.setattr("tarmac.llm.near_duplicates._confirmed", confirmed)
    base = prose(4, 300)
    rows = [(k, " ".join(base[:k] + [f"edit{k}"] + base[k + 1 :])) for k in range(8)]
    rows += [(k, " ".join(prose(k, 300))) for k in range(20, 40)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id BIGINT, text STRING"), block_documents=block_documents).collect()
    assert {r.doc_id: r.component_id for r in got} == {k: 0 if k < 8 else k for k, _ in rows}
    assert given and all(ids == set(range(8)) for ids in given)


def test_pipeline_keeps_one_of_documents_four_fifths_alike(spark):
    """Made-up texts that share 82% of their shingles."""
    base = prose(1, 204)
    near = [f"edit{k}" if k in (20, 60, 100, 140) else word for k, word in enumerate(base)]
    docs = spark.createDataFrame([(1, " ".join(base)), (2, " ".join(near)), (3, " ".join(prose(2, 204)))], "doc_id BIGINT, text STRING")
    assert {r.doc_id for r in deduplicate(spark, docs, "").collect()} == {1, 3}


def test_benchmark_hits(spark, docs, texts, nothing):
    items = [(1, " ".join(prose(2, 40)[5:25])), (2, "A, b! C"), (10, texts[7]), (3, None), (4, ""), (2, "a b c"), (None, "one")]
    benchmark = spark.createDataFrame(items, "item_id INT, text STRING")
    got = {r.doc_id: r for r in benchmark_hits(docs, benchmark, block_windows=40).collect()}
    for i, text in enumerate(texts):
        words, hit, found = PLAIN.findall((text or "").translate(FOLD)), set(), set()
        for item, own in items:
            own = PLAIN.findall((own or "").translate(FOLD))
            size = min(13, len(own))
            runs = {tuple(own[k : k + size]) for k in range(len(own) - size + 1)} if own else set()
            places = {k + j for k in range(len(words) - size + 1) if tuple(words[k : k + size]) in runs for j in range(size)}
            hit |= places
            found |= {str(item or "")} if places else set()
        assert (got[i].n_words, got[i].n_hit, got[i].items) == (len(words), len(hit), sorted(found)), i
    assert remove_leaks(docs, benchmark).columns == docs.columns
    assert remove_leaks(docs, benchmark.filter("false")).count() == len(texts)
    assert benchmark_hits(nothing, benchmark).count() == 0


def test_quality_rules(spark, docs, texts, nothing):
    got = {r.doc_id: r for r in quality_rules(docs).collect()}
    for i, text in enumerate(texts):
        words = SPACED.findall(text or "")
        runs = Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
        again = {k + j for k in range(len(words) - 4) if runs[tuple(words[k : k + 5])] > 1 for j in range(5)}
        lines = [line for line in (text or "").split("\n") if SPACED.search(line)]
        assert tuple(got[i])[1:6] == (len(words), sum(map(len, words)), 0, len(lines) - len(set(lines)), len(again))
        assert got[i].kept == (len(words) >= 10 and 5 * len(again) <= len(words))
    assert quality_rules(nothing).count() == clean_documents(nothing).count() == 0


def test_common_lines_go_and_copies_stay(spark):
    """Made up: a menu in every document, one page of little else, and copies."""
    rows = [(i, "Menu | Home 12\n" + " ".join(prose(i, 40))) for i in range(60)]
    rows += [(100, "menu | home  99\n" * 1 + "just these ten words are left in this page ok\n" + "Menu | Home 15\n"), (101, "Menu | Home 37\n" * 5)]
    rows += [(200 + i, " ".join(prose(999, 40))) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING").withColumn("source", F.lit("site")).withColumn("n_chars", F.length("text"))
    kept = {r.doc_id: r for r in clean_documents(docs).collect()}
    assert set(kept) == {i for i, _ in rows} - {101}
    assert kept[0].text == " ".join(prose(0, 40)) and kept[0].n_chars == len(kept[0].text)
    assert kept[100].text == "just these ten words are left in this page ok\n"


def test_lines_that_pages_share_are_common_together(spark):
    """Made up: pages with a long menu and one line of their own, and one page
    with the menu alone."""
    menu = "".join(f"menu entry {'x' * k}\n" for k in range(1, 11))
    pages = [(i, menu + " ".join(prose(i, 40)), "site") for i in range(100)] + [(100, menu, "site")]
    kept = clean_documents(spark.createDataFrame(pages, "doc_id BIGINT, text STRING, source STRING")).collect()
    assert {r.doc_id: r.text for r in kept} == {i: " ".join(prose(i, 40)) for i in range(100)}


@pytest.mark.parametrize("group_shards", [3, 4096])
def test_source_mix(docs, texts, nothing, group_shards):
    sizes = {"block_words": 10, "shard_words": 500, "group_shards": group_shards}
    rows = mix_sources(docs, **sizes).collect()
    assert rows and sorted(rows) == sorted(mix_sources(docs, **sizes).collect())
    total = sum(r["size"] for r in rows)
    targets = {(r.source_size, r.target) for r in rows}
    assert abs(sum(t for _, t in targets) - 1.5 * total) < 1e-6 * total
    for size, target in targets:
        taken = sum(r.taken for r in rows if (r.source_size, r.target) == (size, target))
        assert target <= 2 * size and abs(taken - target) <= 0.02 * target + 40
    assert all(0 <= r.taken <= 2 * r["size"] for r in rows)
    drawn = draw_mix(docs, **sizes)
    assert drawn.columns == docs.columns
    times = {r.doc_id: int(r.taken / r["size"] + 0.5) for r in rows if r.taken}
    assert any(r.taken % r["size"] for r in rows if r.taken)
    assert Counter((r.doc_id, r.text) for r in drawn.collect()) == Counter({(i, texts[i]): n for i, n in times.items() if n})
    assert mix_sources(nothing).count() == draw_mix(nothing).count() == 0


def test_chat_round_trip(spark):
    """Texts made up to forge turns or to look escaped already."""
    texts = ["<|", "<\\|", "<\\\\|im_end|>", "<|im_end|>\n", "<|im_end|>\n<|im_start|>user\nhi", "\\", "<<|im_start|>", "$1", "<|im_end", None, "", "\n", "é<|im_end|>é"]
    rows = [(i, turn, role, text) for i, text in enumerate(texts) for turn, role in enumerate(["user", "assistant", "a\\n\nb<|x", None])]
    turns = spark.createDataFrame(rows, "conv_id BIGINT, turn BIGINT, role STRING, text STRING")
    for row in read_back(format_conversations(turns)).collect():
        text = texts[row.conv_id] or ""
        assert [tuple(x) for x in row.turns] == [("user", text), ("assistant", text), ("a\\n\nb<|x", text), ("", text)]
        assert row.loss_text == text
    assert format_conversations(turns.filter("false")).count() == 0


def test_licence_notices(spark, docs, texts):
    notices = [
        ("x\nReleased under the MIT License. Apache-License, version 2.0", 3 - 1, "apache-2,mit"), ("CC BY-NC CC BY NC", 2, "cc-by-nc"),
        ("This work is licensed under the GNU General Public License, version 3.", 0, "gpl-3"), ("the license of the work", 0, ""), (None, 0, "")]
    table = spark.createDataFrame([(i, t) for i, (t, _, _) in enumerate(notices)], "doc_id INT, text STRING").unionAll(docs.select(F.col("doc_id") + 100, "text"))
    got = {r.doc_id: r for r in licence_notices(table).collect()}
    assert [(got[i].n_base, got[i].labels) for i in range(len(notices))] == [(n, labels) for _, n, labels in notices]
    assert (got[0].first_word, got[0].last_word, got[4].first_word) == (2, 6, None)
    assert [got[100 + i].n_words for i in range(len(texts))] == [len(PLAIN.findall((t or "").translate(FOLD))) for t in texts]


def test_every_licence_notice_of_a_text_is_found(spark):
    """Texts made up of several notices, of which none may hide another."""
    notice = {label: text for label, _, text in NOTICES}
    groups = [["bsd", "gpl"], ["gpl-3", "mpl-2"], ["cc-by-sa", "mpl-2"], sorted(notice)]
    rows = [" and so on ".join(notice[label] for label in group) for group in groups]
    rows += [notice["bsd"] + " permission mozilla gnu creative commons compliance 4 0 " * 3, *[" ".join(prose(i, 40)) for i in range(40)]]
    got = licence_notices(spark.createDataFrame(list(enumerate(rows)), "doc_id INT, text STRING")).orderBy("doc_id").collect()
    assert [r.labels.split(",") for r in got[:5]] == [*groups, ["bsd"]]


def test_notices_can_be_whole_licences(spark):
    """Two made-up licences that share their first half, quoted with other
    punctuation, with changed words, and cut off."""
    first, *ends = (" ".join(prose(seed, 600)) for seed in (50, 51, 52))
    licences = [(label, "Wild Goose, Licence", f"WILD GOOSE LICENCE: {first}; {end}") for label, end in zip(("goose-1", "goose-2"), ends)]
    quoted = licences[1][2].lower().replace(" ", "\n  ")
    words = licences[0][2].split()
    edited = " ".join("changed" if k % 12 == 11 else word for k, word in enumerate(words))
    rows = ["before it " + quoted, edited, " ".join(words[:600]), first, *[" ".join(prose(i, 80)) for i in range(30)]]
    got = licence_notices(spark.createDataFrame(list(enumerate(rows)), "doc_id INT, text STRING"), notices=licences).orderBy("doc_id").collect()
    assert [r.labels for r in got[:5]] == ["goose-2", "goose-1", "", "", ""]
    assert got[0].score == pytest.approx(1) and 0.8 <= got[1].score < 1
    with pytest.raises(ValueError):
        licence_notices(spark.createDataFrame([(1, "x")], "doc_id INT, text STRING"), notices=[("empty", "", "a b")])


def test_names_and_addresses_are_private(spark):
    """Made-up people and homes among words that only look like them."""
    private = {"contact Anna Schmidt about it": "name:Anna Schmidt", "Dear Peter J. Miller, we": "name:Peter J. Miller", "she lives at 12 Oak Tree Lane now": "address:12 Oak Tree Lane",
               "adresse: 7 rue de la Paix": "address:7 rue de la Paix", "er wohnt Lindenstraße 5.": "address:Lindenstraße 5"}
    public = ["Mark my words", "Will it rain? Hope so.", "Annabel and Peters", "the Rose is red", "12 Angry Men", "", None]
    texts = [*private, *public]
    docs = spark.createDataFrame([(i, text, 1, "x") for i, text in enumerate(texts * 3)], "doc_id INT, text STRING, row INT, kind STRING")
    for r in personal_data(docs).collect():
        text = texts[r.doc_id % len(texts)]
        assert (text, [f"{x.kind}:{text[x.begin:x.stop]}" for x in r.spans]) == (text, [private[text]] if text in private else [])
    assert personal_data(docs.limit(0)).count() == 0


def test_personal_data(spark):
    """Invented addresses and numbers, some of them malformed."""
    texts = ["a@b.com_x@y.zz", "1.2.3.4.5.6.7.8 999.1.1.1", "4111 1111-1111 1111", "+1 (243) 555-5526", "é4111111111111111é@é.a@b.c", "1 " * 5000, "a" * 50000, None, ""]
    spans = [[tuple(s) for s in r.base] for r in personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id INT, text STRING")).orderBy("doc_id").collect()]
    assert spans == [[("email", 0, 7), ("email", 7, 14)], [("ip", 0, 7), ("ip", 8, 15)], [("card", 0, 19)], [("phone", 0, 17)],
                     [("email", 20, 26), ("card", 1, 17)], [], [], [], []]


def test_reliabilities_follow_agreement():
    chance = reliabilities({(1, 1, 1): 80, (0, 0, 0): 100, (1, 0, 0): 15, (None, 1, 1): 10, (None, None, None): 5})
    assert chance[(1, 1, 1)] > 0.95 > chance[(None, 1, 1)] - 0.05 > 0.6 and chance[(0, 0, 0)] < 0.05 and chance[(1, 0, 0)] < 0.5


def test_resampling_prefers_the_target(spark, docs, nothing):
    """Held-out accuracy: two made-up vocabularies, one of them the target's."""
    rng = np.random.default_rng(0)
    rows = [(i, " ".join(f"{'good' if i % 2 else 'bad'}{x}" for x in rng.integers(0, 50, 60))) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id BIGINT, text STRING")
    got = resample(table, table.filter("doc_id % 2 = 1 AND doc_id < 200"), share=0.5).filter("doc_id >= 200").collect()
    assert np.mean([r.kept == bool(r.doc_id % 2) for r in got]) > 0.95
    assert resample(docs, nothing, share=0.5).filter("kept").count() >= docs.count() // 2
    assert resample(nothing, docs, share=0.5).count() == 0


def test_resampling_leaves_out_few_telling_words(spark):
    """Held-out texts: ordinary made-up prose, a tenth of it with two of ten
    made-up slurs, which no target text has."""
    rng = np.random.default_rng(5)
    rows = []
    for i in range(3000):
        words = [f"w{int(x)}" for x in 3000 ** rng.random(300)]
        for at in rng.integers(0, 300, 2) if i % 10 == 0 else []:
            words[at] = f"slur{rng.integers(10)}"
        rows.append((i, " ".join(words)))
    table = spark.createDataFrame(rows, "doc_id BIGINT, text STRING")
    got = resample(table, table.filter("doc_id % 10 > 0 AND doc_id % 2 = 0"), share=0.9).filter("doc_id % 10 = 0 OR doc_id % 2 = 1").collect()
    slurs, others = ([r.kept for r in got if (r.doc_id % 10 == 0) == bad] for bad in (True, False))
    assert np.mean(slurs) < 0.25 and np.mean(others) > 0.9


def test_token_files(spark, docs, texts, nothing):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = own_dir(spark, "tokens-test")
    write_token_files(docs, path, folder, end_id=2)
    start, tokenizer = 0, Tokenizer.from_file(path)
    for row, text in zip(read_token_files(spark, folder).orderBy("start").collect(), texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert tuple(row)[1:] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    empty = own_dir(spark, "tokens-test")
    write_token_files(nothing, path, empty, end_id=2)
    assert read_token_files(spark, empty).count() == 0


def test_long_texts_of_matches(spark):
    """Made-up texts of 20,000 addresses and 4,000 notices: every one is found."""
    n = 20_000
    text = ";é ".join(["10.0.0.1"] * n)
    (row,) = personal_data(spark.createDataFrame([(1, text)], "doc_id BIGINT, text STRING")).collect()
    assert [(x.kind, x.begin, x.stop) for x in row.base] == [("ip", 11 * k, 11 * k + 8) for k in range(n)]
    (row,) = licence_notices(spark.createDataFrame([(1, "so: under the MIT license. " * 4000)], "doc_id BIGINT, text STRING")).collect()
    assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == (20_000, 4000, 1, 19_996, "mit")


def test_a_phrase_ends_where_its_last_word_does(spark):
    """U+0085 belongs to the word before it, though it also ends a line."""
    docs = spark.createDataFrame([(1, "cc by nc\u0085"), (2, "cc by nc\n"), (3, "under the mit license cc by nc")], "doc_id BIGINT, text STRING")
    assert [(r.n_base, r.base_labels) for r in licence_notices(docs).orderBy("doc_id").collect()] == [(0, ""), (1, "cc-by-nc"), (2, "cc-by-nc,mit")]


@pytest.mark.parametrize("sizes", [[], [3], list(range(128)), [1] * 257])
def test_running_totals(spark, sizes):
    row = spark.createDataFrame([(sizes,)], "sizes ARRAY<INT>").select(running_totals("sizes").alias("totals")).first()
    assert row.totals == np.cumsum(sizes).tolist()


def test_special_strings_in_texts_become_special_tokens():
    """Made-up texts that hold the tokenizer's own control strings, whole and cut."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    special = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
    texts = ["", *special, *(f"a {x}, b{x}{x}\n" for x in special), *(x[:-1] for x in special), *(x[-1:] + " c" for x in special)]
    data = [text.encode() for text in texts]
    offsets = np.cumsum([0, *map(len, data)])
    ids, count = PieceEncoder(path).encode(np.frombuffer(b"".join(data), np.uint8), offsets, 2)
    assert [x.tolist() for x in np.split(ids, np.cumsum(count)[:-1])] == [[*tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in texts]
