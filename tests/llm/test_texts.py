"""Text operators against brute force, on small made-up documents with odd rows."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest

from salesmart.llm import jaccard, language, lines, packing, pieces, resampling, sharding, token_files

KIND = "doc_id long, text string, lang string, source string, n_chars long, kept_sha256 string"
MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def docs(spark):
    base = " ".join(f"w{i}" for i in range(80))
    texts = [None, "", " \n\t", "x", "a\n\nB ", base, base, base.upper()] + [base.replace(f"w{i} ", f"v{i} ") for i in range(20, 40)]
    texts += [f"  Shared line\nown {i}\n{'long ' * (50 * i)}" for i in range(12)] + ["zz" * 40_000]
    return spark.createDataFrame([(i, t, "en", "hot" if i % 3 else None, 0, "clash") for i, t in enumerate(texts)], KIND)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], KIND)


def test_frequent_lines_go_everywhere(docs, empty):
    got = {r.doc_id: r for r in lines.drop_frequent_lines(docs).collect()}
    counted = {}
    for r in docs.collect():
        for key in {k.strip(" \t\n\v\f\r").lower() for k in (r.text or "").split("\n")}:
            counted[key] = counted.get(key, 0) + 1
    for r in docs.collect():
        all_lines = (r.text or "").split("\n")
        kept = [k for k in all_lines if not (key := k.strip(" \t\n\v\f\r").lower()) or counted[key] < 10]
        text = "\n".join(kept)
        assert (got[r.doc_id].text, got[r.doc_id].n_dropped) == (text, len(all_lines) - len(kept))
        assert got[r.doc_id].kept_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert lines.drop_frequent_lines(empty).collect() == []


def test_line_counts_and_filters_follow_insertions_and_deletions(spark, docs):
    first, second = (lines.line_counts(docs.where(c)) for c in ("doc_id < 34", "doc_id >= 34"))
    both = lines.changed_counts(first, inserted=second)
    assert sorted(lines.changed_counts(both, deleted=second).collect()) == sorted(first.collect())
    filters = lines.line_filters(first, 5, 2)
    grown = lines.changed_filters(filters, first, both, 5, 2)
    shrunk = lines.changed_filters(grown, both, first, 5, 2)
    for state, counts in ((grown, both), (shrunk, first)):
        held = {r.shard: lines.CuckooFilter(packed=bytes(r.filter)) for r in state.collect()}
        for key, n in counts.collect():
            shard = int(lines.shard_of([bytes(key)], 2)[0])
            assert (shard in held and held[shard].holds([bytes(key)])[0]) == (n >= 5)


def test_cuckoo_filter_keeps_what_finds_no_room():
    digests = [hashlib.blake2b(str(i).encode(), digest_size=16).digest() for i in range(300)]
    small = lines.CuckooFilter(100)
    small.add(digests)
    assert small.aside and lines.CuckooFilter(packed=small.packed()).holds(digests).all()
    small.remove(digests[:150])
    assert small.holds(digests[150:]).all() and not small.holds(digests[:150]).any()


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80), (1, 50)])
def test_near_duplicates_equal_brute_force(docs, empty, size, percent):
    sets = {}
    for r in docs.collect():
        words = (r.text or "").lower().split()
        sets[r.doc_id] = {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    group = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if j < i and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.near_duplicates(docs, size=size, percent=percent).collect()}
    assert got == {i: (len(s), group[i]) for i, s in sets.items()}
    assert jaccard.near_duplicates(empty).collect() == []


def test_packing_respects_room_and_conflicts(docs, empty):
    sizes = {r.doc_id: r for r in packing.measured(docs).collect()}
    rows = packing.pack(packing.measured(docs), capacity=64).collect()
    placed, held = {}, {}
    for r in rows:
        placed[r.doc_id] = placed.get(r.doc_id, 0) + r["size"]
        held.setdefault(r.sequence, []).append(r)
    assert placed == {i: s["size"] for i, s in sizes.items()}
    for own in held.values():
        own.sort(key=lambda r: r.offset)
        assert all(a.offset + a["size"] == b.offset for a, b in zip(own, own[1:])) and own[-1].offset + own[-1]["size"] <= 64
        assert len({sizes[r.doc_id].source for r in own}) == len({sizes[r.doc_id].duplicates for r in own}) == len(own)
    assert packing.pack(packing.measured(empty)).collect() == []


@pytest.mark.parametrize("n_sources", [3, 200])
def test_packing_takes_the_tightest_compatible_sequence(n_sources):
    random = np.random.default_rng(1)
    sizes = np.sort(random.integers(1, 60, 800))[::-1]
    sources = np.where(random.random(800) < 0.3, 0, random.integers(0, n_sources, 800))
    groups = random.integers(0, 500, 800)
    numbers, offsets = packing.pack_group(sizes, sources.astype(str), groups, 100)
    open_ = {}
    for size, source, group, number, offset in zip(sizes, sources, groups, numbers, offsets):
        fits = [used for used, held, copies in open_.values() if used + size <= 100 and source not in held and group not in copies]
        used, held, copies = open_.get(number, (0, set(), set()))
        assert (number in open_) == bool(fits) and offset == used == max(fits, default=0)
        assert source not in held and group not in copies
        open_[number] = (used + size, held | {source}, copies | {group})


def test_shards_are_even_and_gapless(spark, docs, empty):
    rows = sharding.shard_documents(docs.unionByName(docs), shards=7, points=20).collect()
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(rows) == 2 * docs.count() and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and sharding.shard_documents(empty).collect() == []


def test_one_more_shard_moves_few_documents(spark):
    many = spark.range(20_000).selectExpr("id AS doc_id", "'' AS text")
    before, after = ({r.doc_id: r.shard for r in sharding.shard_documents(many, shards=n).collect()} for n in (10, 11))
    assert sum(before[i] != after[i] for i in before) < 0.4 * len(before)


def test_language_backs_off_to_shorter_grams(spark, docs, empty):
    known = spark.createDataFrame([("the house and the garden",  "en"), ("das haus und der garten", "de")] * 5, "text string, lang string")
    langs, model = language.learn(known)
    asked = spark.createDataFrame([(0, "gardens"), (1, "gärten und häuser"), (2, None), (3, "12 ½ ② Ⅷ !"), (4, "漢字")], "doc_id long, text string")
    got = {r.doc_id: r for r in language.identify(asked, langs, model).collect()}
    assert [got[i].lang_pred for i in range(4)] == ["en", "de", "und", "und"] and got[4].lang_pred in langs
    assert all(0 <= r.score <= 1 for r in got.values()) and language.identify(empty, langs, model).collect() == []


def test_words_keep_their_vowel_signs():
    assert language.WORD.findall("हिन्दी में x²") == ["हिन्दी", "में", "x"]


def test_word_evidence_equals_counting_by_hand(spark):
    rows = [("the theme then the", "en"), ("das dash thema", "de"), ("été the", "fr")]
    langs, model = language.learn(spark.createDataFrame(rows, "text string, lang string"))
    tables = [{lang: Counter() for lang in langs} for _ in range(language.LONGEST + 1)]
    parts = lambda word, size: [word] if not size else [m[i : i + size] for m in [f"<{word}>" if size > 1 else word] for i in range(len(m) - size + 1)]
    for text, lang in rows:
        for size, table in enumerate(tables):
            table[lang].update(part for word in text.split() for part in parts(word, size))
    asked = ["the", "themes", "dashing", "é", "zz", "tété", "漢"]
    for word, score, share in zip(asked, *language.word_evidence(asked, model)):
        has = lambda part, size: any(part in tables[size][lang] for lang in langs)
        size = next((s for s in (0, *range(language.LONGEST, 0, -1)) if any(has(p, s) for p in parts(word, s))), None)
        whole = 0 if has(word, 0) else language.LONGEST
        for lang, got, part in zip(langs, score, share):
            kinds = len(set().union(*tables[size].values())) if size is not None else 0
            log = [np.log((tables[size][lang][p] + 0.1) / (tables[size][lang].total() + 0.1 * (kinds + 1))) for p in parts(word, size) if has(p, size)] if size is not None else [0]
            assert got == pytest.approx(np.mean(log)), (word, lang)
            assert part == pytest.approx(np.mean([p in tables[whole][lang] for p in parts(word, whole)] or [0])), (word, lang)


def test_languages_with_few_documents_are_learned(spark):
    letters = "abcdefghij"
    words = [f"th{letters[i // 100]}{letters[i // 10 % 10]}{letters[i % 10]}" for i in range(1000)]
    rows = [(i, " ".join(words[(i * 7 + k) % 1000] for k in range(50)), "en") for i in range(2000)] + [(i, "etxea thaaa", "eu") for i in range(2000, 2003)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert language.learn_from_documents(documents, labelled_rows=100)[0] == ["en", "eu"]
    langs, (known, *_) = language.learn(documents, entries=20)
    assert langs == ["en", "eu"] and language.hashed_parts(["etxea"])[0][0] in known[0] and len(known[0]) == 20
    nothing = language.learn_from_documents(documents.where("false"))
    assert {r.lang_pred for r in language.identify(documents.limit(2), *nothing).collect()} == {"und"}


def test_resampling_keeps_what_is_like_the_good_documents(spark, empty):
    rows = [(i, ("good plain words here " if i % 4 else "click buy now ") * (5 + i % 7)) for i in range(400)] + [(400, None), (401, "")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(0, 400, 3)], "doc_id long, quality int")
    kept = {r.doc_id for r in resampling.resample(frame, labels).where("kept").collect()}
    assert sum((i in kept) == (i % 4 > 0) for i in range(400)) >= 390
    assert resampling.resample(frame, labels, keep=50).where("kept").count() == 50
    assert resampling.resample(empty.select("doc_id", "text"), labels).collect() == []


@pytest.mark.skipif(not os.path.exists(MODEL), reason="no vocabulary file")
def test_pieces_equal_the_library(docs, empty):
    library = pieces.PieceCodec(MODEL).library
    got = {r.doc_id: r for r in pieces.encode_documents(docs, MODEL).collect()}
    odd = ["  a  b ", "é x\0y", "hello▁w", "<s>a</s>", "😀 \r\n\n  ✂", "▁▁a", " "]
    codec = pieces.PieceCodec(MODEL)
    assert [codec.decode(i) for i in codec.encode(odd)] == [library.decode(library.encode(t)) for t in odd]
    for r in docs.collect():
        want = library.encode(r.text or "", add_bos=True, add_eos=True)
        assert (got[r.doc_id].ids, got[r.doc_id].decoded) == (want, library.decode(want))
    assert pieces.encode_documents(empty, MODEL).collect() == []


def test_documents_cut_by_block_borders_are_stitched(spark):
    ids = [5, 2, 2, 7, 7, 7, 7, 7, 7, 2, 9]  # 2 separates
    data = [bytes(b for i in ids[k : k + 3] for b in (i, 0)) for k in range(0, len(ids), 3)]
    blocks = spark.createDataFrame([("f", k, k == 3, bytearray(d)) for k, d in enumerate(data)], "file string, block int, last boolean, data binary")
    rows = token_files.document_lengths(blocks, 2, block_tokens=3).orderBy("document").collect()
    assert [(r.document, r.start, r.n_tokens, r.ended) for r in rows] == [(0, 0, 1, True), (1, 2, 0, True), (2, 3, 6, True), (3, 10, 1, False)]
