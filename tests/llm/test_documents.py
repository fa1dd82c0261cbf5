"""Operators on documents against brute-force versions, over small tables with odd rows.  All texts are made up."""

import os
import random
import re
import zlib

import numpy as np
import pytest

import corpus_pipeline
from keyflux.llm import decontamination, fingerprints, fuzzy_lines, hashing, language_id, links, packing, quality
from keyflux.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from keyflux.llm.repeated_spans import drop_repeated_spans, sentences
from keyflux.llm.shards import shard_documents
from keyflux.llm.token_counts import document_token_counts, read_token_blocks

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, removed string, item string"
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def prose(seed: int, words: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choice("abdeiklmnorstu") for _ in range(r.randint(2, 8))) + r.choice(["", "", "", "", ".", "\n"])
                    for _ in range(words))


def edited(text: str, every: int) -> str:
    return " ".join("changed" if i % every == every - 1 else w for i, w in enumerate(text.split(" ")))


@pytest.fixture(scope="module")
def texts():
    long = prose(1, 30_000)
    base = [prose(n, 80) for n in range(2, 12)]
    crowd = [edited(base[0], every) for every in range(40, 75)]
    return [None, "", "  \n\t ", "One.", "one two three four", "ONE two  three four", "日本語 текст é<|endoftext|> end", long, edited(long, 90),
            *base, *base[:3], *[edited(t, 45) for t in base[3:6]], *crowd, "x" * 70_000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "aa", "s", 1, "a", "b", "c") for i, t in enumerate(texts)]
    rows += [rows[9], (None, texts[9], None, None, None, None, None, None), (None, None, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def components(items, linked):
    root = {i: i for i in items}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in items:
        for b in items:
            if a < b and linked(a, b):
                a1, b1 = sorted((find(a), find(b)))
                root[b1] = a1
    return {i: find(i) for i in items}


def test_word_hashes_do_not_depend_on_neighbours(monkeypatch):
    monkeypatch.setattr(hashing, "SLICE_BYTES", 64)
    import pyarrow as pa
    long = prose(3, 200)
    together = list(hashing.shingle_sets(pa.array(["a b", None, long, "", "B\tA"])))
    alone = [next(hashing.shingle_sets(pa.array([t], pa.string()))) for t in ["a b", None, long, "", "B\tA"]]
    assert all((x == y).all() and len(x) == len(y) for x, y in zip(together, alone))
    assert len(together[2]) == len(shingles(long)) and together[0] != together[4]


def test_near_duplicate_groups_match_all_pairs(docs, texts):
    sets = {i: shingles(t) for i, t in enumerate(texts)}
    want = components(list(sets), lambda a, b: sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]))
    rows = near_duplicate_groups(docs).collect()
    assert len(rows) == docs.count()
    for r in rows:
        if r.doc_id is None:
            assert r.component_id is None and r.kept
        else:
            assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), want[r.doc_id], want[r.doc_id] == r.doc_id)
    assert {r.doc_id for r in drop_near_duplicates(docs).collect()} == {None, *want.values()}


def test_crowd_members_without_a_linked_hub_are_compared_with_all(spark, monkeypatch):
    monkeypatch.setattr(links, "BLOCK", 8)
    monkeypatch.setattr(links, "CELL_SHINGLES", 50)
    r = random.Random(5)
    sets = {i: sorted({*range(20), *(r.randrange(20, 26) for _ in range(5))} - {r.randrange(20)}) for i in range(60)}
    shared = spark.createDataFrame([(1, i, len(s), 60) for i, s in sets.items()], "bucket int, item bigint, size int, members int")
    groups = {i: 0 for i in range(30)} | {i: 30 for i in range(30, 40)}
    codes = spark.createDataFrame([(i, 0, 3 if i == 50 else 0) for i in sets], "item bigint, code_a bigint, code_b bigint")
    pairs = links.crowd_pairs(shared, spark.createDataFrame([*groups.items()], "item bigint, component bigint"), codes, 75, 0)
    apart = {(a, b) for a in sets for b in sets if a < b and groups.get(a, a) != groups.get(b, b) and 50 not in (a, b)
             and 100 * min(len(sets[a]), len(sets[b])) >= 75 * max(len(sets[a]), len(sets[b]))}
    assert {tuple(p) for p in pairs.collect()} == apart
    near = {(a, b) for a, b in apart if 100 * len({*sets[a]} & {*sets[b]}) >= 75 * len({*sets[a]} | {*sets[b]})}
    shingles = spark.createDataFrame([*sets.items()], "item bigint, shingles array<bigint>")
    assert near and near != apart
    assert {tuple(p) for p in links.similar_crowd_pairs(pairs, shingles, 75).collect()} == near
    assert {tuple(p) for p in links.similar_pairs(pairs, shingles, 75).collect()} == near


def test_a_crowd_of_unlike_members_gives_only_its_similar_pairs(spark):
    # Members share 60 numbers of 100, so their signatures may agree; only 3 and 4 have more in common.
    sets = {i: [*range(60), *range(1000 * i, 1000 * i + 40)] for i in range(1, 61)}
    sets[4] = sorted({*sets[3][:95], *range(9000, 9005)})
    shared = spark.createDataFrame([(1, i, 1, 60) for i in sets], "bucket int, item bigint, size int, members int")
    codes = spark.createDataFrame([(i, 0, 0) for i in sets], "item bigint, code_a bigint, code_b bigint")
    shingles = spark.createDataFrame([*sets.items()], "item bigint, shingles array<bigint>")
    none = spark.createDataFrame([], "item bigint, component bigint")
    assert [tuple(p) for p in links.crowd_pairs(shared, none, codes, 75, 0, sets=shingles).collect()] == [(3, 4)]


def test_a_crowd_needs_only_the_parities_of_its_sets(spark):
    sets = {i: [*range(60), *range(1000 * i, 1000 * i + 40)] for i in range(1, 30)}
    sets[4] = sorted({*sets[3][:95], *range(9000, 9005)})
    shared = spark.createDataFrame([(1, i, 1, 29) for i in sets], "bucket int, item bigint, size int, members int")
    codes = spark.createDataFrame([(i, 0, 0) for i in sets], "item bigint, code_a bigint, code_b bigint")
    parities = links.parities(spark.createDataFrame([*sets.items()], "item bigint, shingles array<bigint>"))
    none = spark.createDataFrame([], "item bigint, component bigint")
    assert [tuple(p) for p in links.crowd_pairs(shared, none, codes, 75, 0, sets=parities).collect()] == [(3, 4)]


def test_a_crowd_of_similar_members_is_joined_without_all_its_pairs(spark, monkeypatch):
    monkeypatch.setattr(links, "FIRST_PART", 8)
    monkeypatch.setattr(links, "PART_GROWTH", 4)
    compared, every = [], links.crowd_pairs
    monkeypatch.setattr(links, "crowd_pairs", lambda *a, **k: compared.append(every(*a, **k)) or compared[-1])
    # All but the last two resemble one another; half of them are linked already.  The last two resemble only each other.
    sets = {i: [*range(40), 1000 + i] for i in range(298)} | {i: [*range(500, 540), i] for i in (298, 299)}
    shared = spark.createDataFrame([(1, i, 41, 300) for i in sets], "bucket int, item bigint, size int, members int")
    codes = spark.createDataFrame([(i, 0, 0) for i in sets], "item bigint, code_a bigint, code_b bigint")
    shingles = spark.createDataFrame([*sets.items()], "item bigint, shingles array<bigint>")
    groups = spark.createDataFrame([(i, 0) for i in range(150)], "item bigint, component bigint")
    joined = links.join_crowds(shared, groups, codes, links.parities(shingles), lambda ends: shingles, 75, 0)
    assert {tuple(r) for r in joined.collect()} == {(i, 0) for i in range(298)} | {(298, 298), (299, 298)}
    # All pairs between components would be 33,227.
    assert len(compared) > 1 and sum(pairs.count() for pairs in compared) < 10 * len(sets)


def test_entries_of_shared_buckets_are_counted_once(spark):
    entries = spark.createDataFrame([(1, 5, 2), (1, 5, 2), (1, 6, 2), (2, 7, 2), (2, 7, 2), (None, 7, 2), (3, None, 2)],
                                    "bucket int, item bigint, size int")
    got = links.shared_entries(entries).select("bucket", "item", "size", "members").collect()
    assert sorted(map(tuple, got)) == [(1, 5, 2, 2), (1, 6, 2, 2)]


def test_components_of_a_long_chain(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(100, 160)] + [(7, 3), (3, 3), (None, 5)], "a bigint, b bigint")
    got = {r.item: r.component for r in links.connected_components(chain).collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, 7: 3, 3: 3}


def test_repeated_lines_match_all_pairs(docs, texts):
    lines, small = {}, [i for i, t in enumerate(texts) if len(t or "") < 50_000]
    for i, t in ((i, texts[i]) for i in small):
        for n, line in enumerate((t or "").split("\n")):
            plain = " ".join(line.lower().split())
            if len(plain) >= 20:
                lines.setdefault(plain, []).append((i, n))
    runs = {p: {p[i:i + 12] for i in range(len(p) - 11)} for p in lines}
    groups = {}
    for p, root in components(list(runs), lambda a, b: 100 * len(runs[a] & runs[b]) >= 75 * len(runs[a] | runs[b])).items():
        groups.setdefault(root, []).extend(lines[p])
    want = {place: min(g) for g in groups.values() if len(g) > 1 for place in g}
    short = docs.where("doc_id is not null and (text is null or length(text) < 50000)")
    got = {(r.doc_id, r.line_no): (r.kept_doc_id, r.kept_line_no) for r in fuzzy_lines.repeated_lines(short).collect()}
    assert got == want


def test_similar_lines_of_a_crowd_are_linked_without_a_hub(spark):
    # Made-up variants of one line: each is like one other, but too far from all the rest.
    r, lines = random.Random(7), []
    template = "".join(r.choice("abdeiklmnorstu") for _ in range(400))
    for _ in range(60):
        common = [(r.randrange(400), r.choice("0123456789")) for _ in range(2)]
        for _ in range(2):
            line = list(template)
            for at, c in [*common, *((r.randrange(400), r.choice("0123456789")) for _ in range(2))]:
                line[at] = c
            lines.append("".join(line))
    docs = spark.createDataFrame([*enumerate(lines)], "doc_id bigint, text string")
    got = {r.doc_id: r.kept_doc_id for r in fuzzy_lines.repeated_lines(docs).collect()}
    runs = {i: {p[k:k + 12] for k in range(len(p) - 11)} for i, p in enumerate(lines)}
    assert got == components(list(runs), lambda a, b: 100 * len(runs[a] & runs[b]) >= 75 * len(runs[a] | runs[b]))


def test_repeated_spans_keep_the_first_occurrence(spark):
    passage = "This made up passage has many words in it. They come back word for word in other texts. Nothing else does."
    rows = [(1, f"Start here. {passage} End."), (2, f"Other words. {passage} More."), (3, "Short. Text."), (None, None), (5, "")]
    out = {r.doc_id: r for r in drop_repeated_spans(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert out[1].text == rows[0][1] and out[2].text == "Other words. More." and out[2].removed == 3
    assert out[3].text == "Short. Text." and out[5].text == "" and out[None].text is None
    for t in ("a. b\n\n c!? ", "  ", prose(5, 300), "w " * 90):
        assert "".join(sentences(t)) == t


def test_passages_without_punctuation_go_wherever_they_begin(spark):
    words = [w.strip(".\n") for w in prose(8, 900).split(" ")]
    passage, rows = words[:60], []
    for i in range(12):
        own = words[60 + 60 * i:120 + 60 * i]
        rows.append((i, " ".join([*own[:7 + 3 * i], *passage, *own[7 + 3 * i:]]), "kept", i))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, row_key string, _gone_id int")
    out = {r.doc_id: r for r in drop_repeated_spans(docs).collect()}
    assert out[0].text == rows[0][1] and out[0].row_key == "kept"
    for i in range(1, 12):
        left = out[i].text.split()
        # Only the ends of the passage, which share a part with the text around it, may stay.
        assert sum(w in passage for w in left) < 40 and set(words[60 + 60 * i:120 + 60 * i]) <= set(left)


def test_packing_round_trip(docs, texts):
    from tokenizers import Tokenizer
    exact = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packing.pack_documents(docs.where("doc_id is not null").dropDuplicates(["doc_id"]), RANKS).toPandas()
    assert rows.doc_id.nunique() == len(texts)
    for i, own in rows.sort_values("start").groupby("doc_id"):
        ids = np.array([*exact.encode(texts[i] or "", add_special_tokens=False).ids, 0], "<u4")
        assert own.length.sum() == len(ids) == own.doc_tokens.iloc[0]
        for r in own.itertuples():
            assert zlib.crc32(ids[r.start:r.start + r.length].tobytes()) == r.ids_crc32
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert list(own.offset) == [0, *own.length.cumsum()[:-1]] and own.length.sum() <= 1024


def test_token_counts_across_blocks(spark, tmp_path):
    r = np.random.default_rng(1)
    ids = r.integers(0, 9, 5_000).astype("<u2")
    (tmp_path / "a.bin").write_bytes(ids.tobytes())
    (tmp_path / "b.bin").write_bytes(b"")
    got = document_token_counts(read_token_blocks(spark, str(tmp_path), block_tokens=7), 0).orderBy("document").collect()
    ends = np.flatnonzero(ids == 0)
    starts = np.r_[0, ends + 1]
    want = [(k, s, e - s) for k, (s, e) in enumerate(zip(starts, np.r_[ends, len(ids)])) if s < len(ids)]
    assert [(x.document, x.start, x.tokens) for x in got] == want


def test_shards_are_even_and_keep_copies_together(spark):
    rows = [(i, f"text {i % 400}" if i % 2 else f"alone {i}") for i in range(4000)] + [(None, None), (3, "text 3")]
    out = shard_documents(spark.createDataFrame(rows, "doc_id bigint, text string")).toPandas()
    sizes = out.groupby("shard").slot.agg(["size", "max", "nunique"])
    assert len(out) == 4002 and len(sizes) == 24 and sizes["size"].max() - sizes["size"].min() <= 1
    assert (sizes["max"] + 1 == sizes["size"]).all() and (sizes["nunique"] == sizes["size"]).all()
    copies = out.groupby("text_crc32").shard.agg(["size", "nunique"])
    assert (copies[copies["size"] > 1]["nunique"] == 1).mean() > 0.9


def test_copies_that_fit_a_shard_stay_together(spark):
    def shards_of(copies: int, groups: int, rows: int) -> list[int]:
        texts = [f"copy {i // copies}" if i < copies * groups else f"alone {i}" for i in range(rows)]
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
        out = shard_documents(docs).toPandas().sort_values("doc_id")
        return list(out["shard"][:copies * groups].groupby(out["doc_id"] // copies).nunique())

    assert shards_of(180, 1, 6000) == [1]
    assert shards_of(10, 6, 300).count(1) >= 5
    # Two thirds of all rows need 16 of the 24 shards.
    assert shards_of(2000, 1, 3000)[0] <= 24


def test_fingerprints_estimate_likeness(spark):
    a, b = prose(1, 3000), prose(2, 3000)
    pairs = [(a, a), (a, b), (a, a + " " + b), ("", None), ("x y", "X  y"), ("x", "")]
    f = fingerprints
    out = spark.createDataFrame(pairs, "a string, b string").select("*", f.sketch("a").alias("s"), f.sketch("b").alias("t")).select(
        f.resemblance("s", "t").alias("r"), f.containment("s", "t").alias("c"), f.distinct_runs("t").alias("n"),
        f.fingerprint(f.merged("s", "t")).alias("m"), f.fingerprint("t").alias("ft")).collect()
    assert [round(x.r, 1) for x in out] == [1, 0, 0.5, 1, 1, 0]
    assert out[2].c > 0.85 and abs(out[2].n / 5996 - 1) < 0.2 and out[2].m == out[2].ft


def test_benchmark_items_within_their_budget(spark):
    def distance(p, t):
        row = [0] * (len(t) + 1)
        for i, c in enumerate(p, 1):
            row, last = [i], row
            for j, d in enumerate(t, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (c != d)))
        return min(row)

    r = random.Random(3)
    for _ in range(200):
        p, t = ("".join(r.choice("ab c") for _ in range(r.randint(1, n))) for n in (70, 90))
        assert decontamination.best_match(p, t)[0] == distance(p, t)
    item = prose(9, 40)
    near = item.replace("a", "e", 3)
    rows = [(1, f"{prose(4, 50)} {item.upper()} {prose(5, 9)}"), (2, near), (3, prose(6, 99)), (4, None), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    items = spark.createDataFrame([(7, item), (7, item), (8, "too short"), (9, None), (None, item)], "item_id bigint, text string")
    found = {x.doc_id: [tuple(h) for h in x.items_found] for x in decontamination.with_items_found(docs, items).collect()}
    assert found == {1: [(7, 0)], 2: [(7, 3)], 3: [], 4: [], None: []}
    assert decontamination.drop_contaminated(docs, items.limit(0)).count() == 5


def test_languages_and_unknown_words(spark):
    rows = [(f"{w} {w}a {w}b", lang) for lang, stem in (("xx", "kor"), ("yy", "mel")) for w in (stem, stem + "i", stem + "u") * 9]
    model = language_id.fit_language_model(spark.createDataFrame([*rows, (None, "xx"), ("kor", None)], "text string, lang string"))
    asked = [("KORI kora", "xx"), ("melzzz", "yy"), ("123 !", "und"), ("½ ²", "und"), (None, "und"), ("", "und")]
    docs = spark.createDataFrame(asked, "text string, score string")
    assert [r.lang_pred for r in language_id.predict_languages(docs, model).collect()] == [w for _, w in asked]
    nothing = language_id.fit_language_model(spark.createDataFrame([], "text string, lang string"))
    assert {r.lang_pred for r in language_id.predict_languages(docs, nothing).collect()} == {"und"}


def test_a_language_with_little_text_does_not_take_over(spark):
    rows = [(prose(n, 200), "xx") for n in range(40)] + [(prose(n, 200).translate(str.maketrans("abdei", "vwzyq")), "yy") for n in range(40, 80)]
    rare = [("hapax fugit grex", "rare"), ("123 456", "none")]
    model = language_id.fit_language_model(spark.createDataFrame(rows + rare, "text string, lang string"))
    assert model.languages == ["rare", "xx", "yy"]
    out = language_id.predict_languages(spark.createDataFrame(rows, "text string, lang string"), model).collect()
    assert all(r.lang_pred == r.lang for r in out)


def test_quality_separates_held_out_texts(spark):
    rows = [(i, prose(i, 60) if i % 2 else prose(i, 60).upper().replace(" ", "!! ")) for i in range(300)]
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(None, 1), (5, None)], "doc_id bigint, quality int")
    out = quality.score_quality(docs, quality.fit_quality_model(docs, labels)).collect()
    held_out = [r for r in out if 200 <= r.doc_id < 300]
    assert sum(r.predicted == r.doc_id % 2 for r in held_out) >= 97 and all(0 <= r.score <= 1 for r in out)
    assert quality.fit_quality_model(docs, labels.where("quality = 1")) is None


def test_quality_is_learned_from_every_labelled_text(spark, monkeypatch):
    monkeypatch.setattr(quality, "BLOCK_ROWS", 64)
    # Only 3 of 24,000 labelled texts are good, and they alone have digits.
    docs = spark.range(24_000).selectExpr("id as doc_id", "if(id % 8000 = 17, '12 34 567 890', concat('some words ', repeat('a', int(id % 50)))) as text")
    model = quality.fit_quality_model(docs, docs.selectExpr("doc_id", "int(doc_id % 8000 = 17) as quality"))
    rows = docs.selectExpr("text").distinct().toPandas()["text"]
    shares = docs.groupBy("text").count().toPandas().set_index("text")["count"][rows].to_numpy() / 24_000
    x = quality.text_features(quality.pa.array(rows))
    assert np.allclose(model.center, shares @ x)
    scores = ((x - model.center) / model.scale) @ model.weights
    assert rows[scores.argmax()] == "12 34 567 890"


def test_quality_labels_meet_features_and_not_texts(spark, monkeypatch, capsys):
    def keep_plan(df, job):
        df.explain()
        return materialize(df, job)

    materialize = quality.materialize
    monkeypatch.setattr(quality, "materialize", keep_plan)
    docs = spark.range(40).selectExpr("id as doc_id", "repeat('some text ', int(id)) as text")
    assert quality.fit_quality_model(docs, docs.selectExpr("doc_id", "int(doc_id % 2) as quality"))
    plan = capsys.readouterr().out
    # The join stands above the features in the plan, so it takes them as input.
    assert 0 < plan.index("Join") < plan.index("MapInArrow")


def test_pipeline_takes_odd_and_empty_tables(spark, docs, empty, tmp_path):
    items = spark.createDataFrame([(1, prose(11, 80))], "item_id bigint, text string")
    for name, table in (("odd", docs.select("doc_id", "text", "lang", "source", "n_chars")), ("none", empty.drop("score", "removed", "item"))):
        table.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        items.write.parquet(f"{tmp_path}/{name}/benchmark.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/odd").count() > 0
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0


def test_empty_tables(empty):
    for operator in (near_duplicate_groups, fuzzy_lines.drop_repeated_lines, drop_repeated_spans, shard_documents,
                     lambda d: packing.pack_documents(d, RANKS), lambda d: quality.score_quality(d, None)):
        assert operator(empty).count() == 0


def test_extra_columns_survive(docs):
    for out in (fuzzy_lines.drop_repeated_lines(docs), drop_near_duplicates(docs)):
        assert sorted(out.columns) == sorted(docs.columns) and out.count() > 0
    assert drop_repeated_spans(docs).count() == docs.count()
