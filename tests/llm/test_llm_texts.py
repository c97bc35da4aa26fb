"""Corpus operators against brute force on small texts made up for the tests."""

import glob
import hashlib
import pickle
import random
import time
from collections import Counter

import pytest
import tiktoken
import zstandard
from pyspark.sql import functions as F

from storelytics.llm import bpe, exact_dedup, html_text, line_dedup, near_dedup, packing, quality_model, quality_rules
from storelytics.llm import substring_dedup, toxicity
from storelytics.llm.shingles import jaccard_at_least, shingle_set
from storelytics.llm.tables import keep_table
from storelytics.llm.units import SPLIT_PATTERN, pre_tokens, read_ranks, units

ODD = [(900, None), (901, ""), (902, " \n\t "), (903, "a" * 3000), (904, "é" * 500), (905, "one  two \n three "),
       (None, "text without an id"), (906, "repeated row"), (906, "repeated row"), (907, "<|endoftext|> is text")]


def words(rng, n, letters="abcdefgh"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(1, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Documents with exact copies, near copies, shared passages and odd rows."""
    rng = random.Random(4)
    passages = [words(rng, n) for n in (20, 45, 60, 90, 200)]
    made = []
    for k in range(150):
        kind = rng.random()
        if made and kind < 0.2:
            made.append((k, rng.choice(made)[1]))
        elif made and kind < 0.4:
            copy = rng.choice(made)[1].split(" ")
            copy[rng.randrange(len(copy))] = "edited"
            made.append((k, " ".join(copy)))
        else:
            made.append((k, "\n".join(rng.choice([words(rng, rng.randint(1, 60)), rng.choice(passages)])
                                      for _ in range(rng.randint(1, 5)))))
    return made + ODD


@pytest.fixture(scope="module")
def docs(spark, rows):
    """The rows with further columns whose names operators use themselves."""
    df = spark.createDataFrame(rows, "doc_id long, text string")
    return df.select("*", *(F.lit("x").alias(name) for name in ("size", "kept", "hash", "marks", "component", "row")))


def test_exact_duplicates(docs, rows):
    for largest in (False, True):
        got = exact_dedup.exact_duplicates(docs, keep_largest=largest).collect()
        groups = {}
        for doc_id, text in rows:
            groups.setdefault(text or "", []).append(doc_id)
        expected = Counter()
        for text, ids in groups.items():
            known = [i for i in ids if i is not None]
            keep = (max if largest else min)(known) if known else None
            expected.update((i, keep, len(ids), hashlib.sha256(text.encode()).hexdigest()) for i in ids)
        assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == expected
        assert sum(r.kept for r in got) == len(groups)


def test_frequent_copies_take_the_other_way(spark):
    df = spark.range(500).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, "same").otherwise(
        F.concat(F.lit("text "), F.col("id"))).alias("text"))
    got = exact_dedup.exact_duplicates(df)
    assert got.where("kept").count() == 168
    assert got.where("group_size = 333 and keep_id = 1").count() == 333


def cut_by_brute_force(rows, match=200):
    counts = Counter()
    for _, text in rows:
        data = (text or "").encode()
        counts.update(data[i:i + match] for i in range(len(data) - match + 1))
    expected = Counter()
    for doc_id, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - match + 1):
            if counts[data[i:i + match]] > 1:
                gone[i:i + match] = b"\1" * match
        spans = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        expected[doc_id, len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g)] += 1
    return expected


def cut_by_operator(docs):
    return Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept))
                   for r in substring_dedup.cut_repeats(docs).collect())


def test_substrings_equal_brute_force(docs, rows):
    assert cut_by_operator(docs) == cut_by_brute_force(rows)
    edited = substring_dedup.remove_repeats(docs)
    assert edited.columns == docs.columns and edited.count() == len(rows)


def test_texts_of_equal_length_without_own_id(spark):
    """Only the shared passage goes, though all texts are equally long and share or lack their ids."""
    rng = random.Random(6)
    line = words(rng, 300)[:400]
    rows = []
    for k in range(24):
        own = [words(rng, 300)[:400] for _ in range(3)]
        rows.append((None if k % 3 else 5, "\n".join([*own[:k % 4], line, *own[k % 4:]])))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert cut_by_operator(docs) == cut_by_brute_force(rows)
    got = Counter((r.doc_id, r.text) for r in line_dedup.delete_repeated_lines(docs).collect())
    whole = [row for row in rows if row in got]
    assert len(whole) == 1 and whole[0][0] is None
    assert got == Counter(row if row in whole else (row[0], "\n".join(p for p in row[1].split("\n") if p != line))
                          for row in rows)


def test_no_task_holds_a_large_anchor(spark, monkeypatch):
    """Documents that share a passage between texts of their own, where all anchors above 1000 bytes are large."""
    rng = random.Random(1)
    passage = words(rng, 200)
    rows = [(k, words(rng, 60) + passage[rng.randrange(20):] + words(rng, 60)) for k in range(40)]
    search = substring_dedup._search_dictionary

    def watched(match):
        def run(batches):
            held = list(batches)
            for batch in held:
                assert batch["bytes"].str.len().groupby(batch["anchor"]).sum().max() <= 1000
            yield from search(match)(held)
        return run

    monkeypatch.setattr(substring_dedup, "SORTED_BYTES", 1000)
    monkeypatch.setattr(substring_dedup, "_search_dictionary", watched)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert cut_by_operator(docs) == cut_by_brute_force(rows)


def test_later_line_runs_go(spark):
    rng = random.Random(8)
    lines = [words(rng, rng.randint(1, 9)) for _ in range(25)]
    rows = [(k, "\n".join(lines[(7 * k + j) % 25] if rng.random() < 0.8 else rng.choice([*lines, ""])
                          for j in range(rng.randrange(25)))) for k in range(50)]
    first, found = {}, []
    for k, text in rows:
        full = [(i, line) for i, line in enumerate(text.split("\n")) if line.strip()]
        for a in range(len(full)):
            for b in range(a, len(full)):
                if sum(len(line.split()) for _, line in full[a:b + 1]) >= 12:
                    found.append((tuple(line for _, line in full[a:b + 1]), k, full[a][0], full[b][0]))
    gone = {k: set() for k, _ in rows}
    for run, k, a, b in found:
        origin = first.setdefault(run, (k, a, b))
        if origin != (k, a, b):
            gone[k] |= set(range(max(a, origin[2] + 1) if origin[0] == k else a, b + 1))
    expected = {k: "\n".join(line for i, line in enumerate(t.split("\n")) if i not in gone[k]) for k, t in rows}
    got = line_dedup.delete_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), 12)
    assert {r.doc_id: r.text for r in got.collect()} == expected


def test_line_dedup_keeps_odd_rows(docs, rows):
    got = line_dedup.delete_repeated_lines(docs)
    assert got.columns == docs.columns and got.count() == len(rows)
    assert got.where("doc_id = 900 and text is null").count() == 1


def test_near_duplicates_equal_brute_force(docs, rows):
    sets = {i: shingle_set(t) for i, t in rows if i is not None}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i
    ids = sorted(sets)
    for a in ids:
        for b in ids:
            if a < b and len(sets[a]) and len(sets[b]) and jaccard_at_least(sets[a], sets[b], 75):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    got = near_dedup.near_duplicates(docs).collect()
    assert len(got) == len(rows)
    assert all((r.component_id, r.n_shingles) == (root(r.doc_id), len(sets[r.doc_id])) for r in got if r.doc_id is not None)


def test_blocks_of_large_buckets(docs, monkeypatch):
    whole = {(r.doc_id, r.component_id) for r in near_dedup.near_duplicates(docs).collect()}
    monkeypatch.setattr(near_dedup, "BLOCK", 4)
    assert {(r.doc_id, r.component_id) for r in near_dedup.near_duplicates(docs).collect()} == whole


def test_texts_just_below_the_threshold_do_not_meet(spark, monkeypatch):
    """Each text shares 84 % of its shingles with a common one, so any two are about 72 % alike."""
    rng = random.Random(6)
    common, written = words(rng, 400, "abcdefghijklmnop").split(" "), {}
    keep = near_dedup.keep_table
    monkeypatch.setattr(near_dedup, "keep_table", lambda df, name: written.setdefault(name, []).append(keep(df, name)) or
                        written[name][-1])
    texts = [" ".join(common + [f"own{k}x{j}" for j in range(76)]) for k in range(300)]
    texts += [texts[0] + " end", texts[299] + " more words"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(df).collect()}
    assert got == {**{k: k for k in range(300)}, 300: 0, 301: 299}
    assert sum(table.count() for table in written["meetings"]) <= 4


def test_texts_do_not_meet_a_group_that_their_length_rules_out(spark, monkeypatch):
    """Short texts around a common passage are near copies of each other; longer ones are 73 % alike to them at most."""
    rng = random.Random(6)
    common, written = words(rng, 400, "abcdefghijklmnop").split(" "), {}
    keep = near_dedup.keep_table
    monkeypatch.setattr(near_dedup, "keep_table", lambda df, name: written.setdefault(name, []).append(keep(df, name)) or
                        written[name][-1])
    texts = [" ".join(common + [f"own{k}x{j}" for j in range(36 if k < 20 else 110)]) for k in range(220)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(df).collect()}
    assert got == {k: 0 if k < 20 else k for k in range(220)}
    assert sum(table.count() for table in written["meetings"]) <= 20


def test_kept_tables_leave_no_shuffle_files(spark):
    folders = [str(f) for f in spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()]

    def files():
        return {f for folder in folders for f in glob.glob(f"{folder}/*/shuffle_*.data")}

    before = files()
    kept = keep_table(spark.range(1000).repartition(4, "id"), "numbers")
    until = time.monotonic() + 20
    while files() - before and time.monotonic() < until:
        time.sleep(0.1)
    assert not files() - before
    assert kept.count() == 1000


def test_texts_that_share_an_id_keep_their_links(spark):
    rng = random.Random(8)
    one, two, three = (words(rng, 80) for _ in range(3))
    rows = [(7, one), (7, two), (8, one + " end"), (9, two + " end"), (None, three), (None, three + " end"), (None, three)]
    got = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, r.component_id, r.kept) for r in got) == Counter(
        [(7, 7, True)] * 2 + [(8, 7, False), (9, 7, False)] + [(None, None, True)] * 3)


def test_ids_beyond_floats_stay_exact_beside_a_null(spark):
    big = (1 << 60) + 1
    df = spark.createDataFrame([(big, "one text"), (None, "another text")], "doc_id long, text string").coalesce(1)
    pages = df.select(F.col("doc_id").alias("page_id"), F.lit("u").alias("url"), F.col("text").alias("html"))
    ranks = read_ranks()
    for result in (near_dedup.near_duplicates(df), quality_rules.judge_quality(df), packing.pack_documents(df, ranks),
                   bpe.encode_documents(df, ranks), exact_dedup.exact_duplicates(df), substring_dedup.cut_repeats(df),
                   line_dedup.delete_repeated_lines(df), quality_model.score_quality(quality_model.measure(df), {}),
                   toxicity.score_toxicity(df, (-8.0, {})), html_text.extract_pages(pages)):
        assert {row[0] for row in result.collect()} == {big, None}


def test_bpe_round_trip(docs, rows):
    ranks = read_ranks()
    encode = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    got = bpe.decode_documents(bpe.encode_documents(docs, ranks), ranks).collect()
    assert Counter((r.doc_id, tuple(r.ids), bytes(r.decoded)) for r in got) == Counter(
        (i, tuple(encode(t or "")), (t or "").encode()) for i, t in rows)


def test_documents_without_ids_make_bounded_blocks(spark, monkeypatch):
    assemble = bpe._assemble

    def watched(first, docs, answers):
        unpack = zstandard.ZstdDecompressor().decompress
        assert sum(len(pickle.loads(unpack(packed))[1]) for packed in docs["documents"]) <= 2048
        return assemble(first, docs, answers)

    monkeypatch.setattr(bpe, "_assemble", watched)
    docs = spark.range(5000, numPartitions=1).select(
        F.when(F.col("id") % 3 == 0, 7).cast("long").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"))
    ranks = read_ranks()
    got = bpe.decode_documents(bpe.encode_documents(docs, ranks), ranks).collect()
    assert Counter((r.doc_id, bytes(r.decoded)) for r in got) == Counter(
        (7 if k % 3 == 0 else None, f"text {k}".encode()) for k in range(5000))


def test_units_cut_between_pre_tokens():
    rng = random.Random(2)
    for _ in range(3000):
        text = "".join(rng.choices(" \n\tab1.'s ", k=rng.randrange(12)))
        assert "".join(units(text)) == text
        assert [p for unit in units(text) for p in pre_tokens(unit)] == pre_tokens(text)


def test_packing(docs, rows):
    got = packing.pack_documents(docs, read_ranks(), capacity=256).toPandas()
    ordered = got.sort_values(["sequence_id", "offset"])
    by_sequence = ordered.groupby("sequence_id")["length"]
    assert (by_sequence.cumsum() - ordered["length"] == ordered["offset"]).all() and by_sequence.sum().max() <= 256
    assert got["sequence_id"].nunique() <= 1.02 * got["length"].sum() / 256 + 1
    assert got.loc[got["piece"] > 0, "length"].eq(256).all()
    assert (got["piece"] == 0).sum() == len(rows)


def test_quality_rules(docs):
    got = {r.doc_id: r for r in quality_rules.judge_quality(docs).collect()}
    assert got[900].base_failed and got[900].n_words == 0 and not got[900].kept
    page = quality_rules.Page("a b c a b c\nx\nx\n#")
    assert (page.n_repeat_words, page.n_dup_lines, page.n_symbols, page.word_chars) == (6, 1, 1, 9)


def test_main_text():
    page = ("<title>t</title><script>var a='<p>';</script><nav><a href='/'>Home</a></nav><div class=\"ad\">Buy now.</div>"
            "<article><h1>Head &amp; line</h1><p>First <b>bold</b>\n text.<p>Second.<div class='comments'>Nice!</div>"
            "</article><footer>&copy; someone.</footer>")
    assert html_text.main_text(page) == "Head & line First bold text. Second."
    assert html_text.main_text(None) == html_text.main_text("") == ""


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    for operator in (exact_dedup.exact_duplicates, substring_dedup.cut_repeats, line_dedup.delete_repeated_lines,
                     near_dedup.near_duplicates, quality_rules.judge_quality,
                     lambda d: bpe.encode_documents(d, read_ranks()), lambda d: packing.pack_documents(d, read_ranks())):
        assert operator(empty).count() == 0
