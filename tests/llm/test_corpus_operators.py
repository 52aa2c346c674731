"""The corpus operators against brute force on small rows, odd ones included."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tambon.llm import decontamination, fingerprints, id_files, near_duplicates, packing, personal_data, repeated_spans, sharding, tokens
from tests.llm.corpus import PASSAGE, odd_documents, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TEXTS = {row[0]: row[1] or "" for row in odd_documents()}


def lowered(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def _shingles(text: str) -> frozenset:
    words = WORD.findall(lowered(text))
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def test_near_duplicate_groups_equal_all_pairs(documents):
    sets = {k: _shingles(t) for k, t in TEXTS.items()}
    root = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                shared = len(sets[a] & sets[b])
                if shared and 100 * shared >= 85 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.group_near_duplicates(documents, 85).collect()}
    assert found == {k: (len(s), root[k]) for k, s in sets.items()}
    assert sum(k != r for k, r in root.items()) >= 5


def test_copies_with_equal_or_missing_ids_are_kept_once(spark):
    a, b, c, d = (prose(n, 60) for n in range(200, 204))
    rows = [(9, a), (4, a), (4, a), (None, a), (None, b), (None, b), (7, c), (7, d), (8, None), (None, "")]
    kept = near_duplicates.keep_one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string").repartition(3), "")
    expected = [(4, a), (None, b), (7, c), (7, d), (8, None), (None, "")]
    assert Counter(tuple(r) for r in kept.collect()) == Counter(expected)


def test_links_survive_small_blocks(spark, monkeypatch):
    """Chains of edits: neighbours are similar, the ends are not."""
    monkeypatch.setattr(near_duplicates, "BLOCK", 3)
    monkeypatch.setattr(near_duplicates, "CHUNK", 4)
    words = prose(9, 300).split()
    rows = []
    for n in range(12):
        words[20 * n] = f"edit{n}"
        rows.append((n, " ".join(words)))
    found = near_duplicates.group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 85).collect()
    assert {r.component_id for r in found} == {0}


def test_links_grow_with_the_texts_and_not_with_their_pairs():
    """Near copies of two texts in one cell; half of each are held."""
    texts = [prose(300 + n % 2, 200) + f" tail{n}" for n in range(200)]
    rows = sorted(({"cell": "c", "role": int(n >= 100), "id": n, "text": t} for n, t in enumerate(texts)), key=lambda r: r["role"])
    halves = [pa.RecordBatch.from_pylist(rows[:130]), pa.RecordBatch.from_pylist(rows[130:])]
    links = [pair for batch in near_duplicates._links(iter(halves), 85) for pair in zip(*batch.to_pydict().values(), strict=True)]
    reached = {0, 1}
    for _ in range(3):
        reached |= {x for pair in links for x in pair if reached & set(pair)}
    assert reached == set(range(200)) and all((a - b) % 2 == 0 for a, b in links)
    assert len(links) <= 200


def test_super_min_hash_estimates_similarity():
    items = np.random.default_rng(0).integers(0, 2**63, 900).astype(np.uint64)
    a, b = near_duplicates.super_min_hash([items[:600], items[300:]])
    assert abs((a == b).mean() - 1 / 3) < 0.12
    single = near_duplicates.super_min_hash([items[:1]])[0] >> np.uint64(48)
    assert sorted(single) == list(range(near_duplicates.BANDS * near_duplicates.ROWS))


def test_repeated_spans_equal_brute_force(documents):
    first, expected = {}, {}
    words = {k: WORD.findall(TEXTS[k]) for k in sorted(TEXTS)}
    for k, w in words.items():
        for i in range(len(w) - 12):
            first.setdefault(tuple(w[i : i + 13]), k)
    for k, w in words.items():
        gone = {j for i in range(len(w) - 12) if first[tuple(w[i : i + 13])] < k for j in range(i, i + 13)}
        expected[k] = (len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone))
    found = repeated_spans.remove_repeated_spans(documents).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in found} == expected
    assert sum(v[1] > 0 for v in expected.values()) >= 6


def test_texts_with_equal_ids_lose_only_their_own_repeated_spans(spark):
    """The first document has the passage; of the two texts with id 2, one is short."""
    texts = [(1, PASSAGE), (2, "short"), (2, f"{prose(5, 600)} {PASSAGE}"), (2, f"{PASSAGE} tail"), (None, PASSAGE), (3, None)]
    found = repeated_spans.remove_repeated_spans(spark.createDataFrame(texts, "doc_id int, text string")).collect()
    expected = [(1, 0, PASSAGE), (2, 0, "short"), (2, 40, prose(5, 600)), (2, 40, "tail"), (None, 0, PASSAGE), (3, 0, "")]
    assert sorted((r.doc_id or 0, r.n_removed, r.kept) for r in found) == sorted((k or 0, *rest) for k, *rest in expected)


def test_decontamination_equals_brute_force(spark, documents):
    items = [(1, PASSAGE.upper()), (2, PASSAGE[:60]), (3, "one two three"), (4, None), (5, " ?! "), (6, prose(500, 30)), (7, PASSAGE)]
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = defaultdict(set)
    for name, text in items:
        w = pattern.findall(lowered(text or ""))
        size = min(13, len(w))
        for i in range(len(w) - size + 1 if w else 0):
            windows[tuple(w[i : i + size])].add(str(name))
    expected = {}
    for k, text in TEXTS.items():
        w, hit, names = pattern.findall(lowered(text)), set(), set()
        for size in {len(x) for x in windows}:
            for i in range(len(w) - size + 1):
                if tuple(w[i : i + size]) in windows:
                    hit |= set(range(i, i + size))
                    names |= windows[tuple(w[i : i + size])]
        expected[k] = (len(w), len(hit), sorted(names), bool(hit) and 20 * len(hit) >= len(w))
    clashing = documents.withColumn("items", F.lit(1)).withColumn("h", F.lit(2))
    found = decontamination.judge(clashing, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in found} == expected
    assert sum(v[3] for v in expected.values()) >= 4
    empty = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.judge(documents, empty).filter("contaminated or n_hit > 0").count() == 0


def test_fingerprints_estimate_generalised_jaccard(documents):
    order = sorted(TEXTS, reverse=True)
    following = dict(zip(order, order[1:] + order[:1], strict=True))
    found = {r.doc_id: r for r in fingerprints.fingerprint_edits(documents).collect()}
    assert found.keys() == TEXTS.keys()
    errors = []
    for k, r in found.items():
        own, cut = TEXTS[k], len(TEXTS[k]) // 3
        edited = own[: len(own) - cut] + TEXTS[following[k]][:cut]
        a, b = Counter(WORD.findall(lowered(own))), Counter(WORD.findall(lowered(edited)))
        if a and b:
            errors.append(r.near_edited - sum((a & b).values()) / sum((a | b).values()))
        assert r.n_chars == len(own)
    assert abs(np.mean(errors)) < 0.05 and np.std(errors) < 0.12
    assert found[8].fingerprint != found[7].fingerprint
    assert found[9].fingerprint == found[18].fingerprint == found[19].fingerprint


def test_long_texts_without_a_common_word_are_not_alike():
    texts = [" ".join(f"{letter}{n}" for n in range(20_000)) for letter in "abcd"]
    prints = fingerprints.fingerprints(pa.array([*texts, texts[0] + " " + texts[1]]))
    assert fingerprints.likeness(prints[:3], prints[1:4]).max() <= 1 / 64
    assert 0.3 < fingerprints.likeness(prints[:1], prints[4:])[0] < 0.7


def test_personal_data_patterns_repeats_and_masks(spark):
    """All names, numbers and addresses here are made up for the test."""
    text = "call +1 (988) 555-2485 or 1-988-555-2485, mail jo.x42@a.example.com, hosts 300.1.1.1, 1.2.3.4, card 4111 1111 1111 1111, not 4111111111111112"
    rows = [(1, text), (2, None), (3, ""), (4, "no data, 12 apples"), (5, "é a@b.c_d@e.f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_chars", F.lit(0))
    found = {r.doc_id: [(s.kind, s.base, r.text[s.start : s.end]) for s in r.spans] for r in personal_data.with_spans(docs).collect()}
    assert found[1] == [
        ("email", True, "jo.x42@a.example.com"),
        ("ip", True, "1.2.3.4"),
        ("card", True, "4111 1111 1111 1111"),
        ("phone", True, "+1 (988) 555-2485"),
        ("phone", False, "1-988-555-2485"),
    ]
    assert found[2] == found[3] == found[4] == []
    assert found[5] == [("email", True, "a@b.c"), ("email", True, "_d@e.f")]
    masked = {r.doc_id: r for r in personal_data.mask(spark, docs, "").collect()}
    assert "555" not in masked[1].text and "[phone]" in masked[1].text and masked[4].text == "no data, 12 apples"
    assert masked[2].text is None and masked[1].n_chars == len(masked[1].text)


@pytest.mark.parametrize("repeats", [1, 2, 3, 4, 200])
def test_every_repeat_of_a_datum_is_found(repeats):
    """A made-up phone number, then the same without its plus sign."""
    text = "+19885552485" + " or 19885552485" * repeats
    (spans,) = personal_data.find([text], personal_data.SkipChainField())
    assert [text[a:b] for _, a, b, _ in spans] == ["+19885552485"] + ["19885552485"] * repeats
    assert {kind for kind, *_ in spans} == {personal_data.KINDS.index("phone")}


def test_repeats_are_found_with_blanks_and_between_other_numbers():
    """Made-up numbers; the last two are other numbers and stay."""
    spellings = ["1 988 555 2485", "1 (988) 555 - 2485", "1.988.555.2485", "19885552485"]
    text = "+1 988 555 2485; " + ", then ".join(f"12 {s} 7" for s in spellings) + "; 1 988 555 2486, x19885552485"
    (spans,) = personal_data.find([text], personal_data.SkipChainField())
    assert [text[a:b] for _, a, b, _ in spans] == ["+1 988 555 2485", *spellings]


@pytest.mark.parametrize("most_open", [1, 8])
def test_packing_keeps_every_id_and_fills_windows(documents, most_open):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = packing.pack(documents.coalesce(1), path, end=1, length=64, most_open=most_open).collect()
    whole, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        whole[p.doc_id].append((p.start, bytes(p.ids)))
        sequences[p.sequence_id].append((p.offset, len(p.ids) // 4))
    ids = tokens.encoder(path).encode([TEXTS[k] for k in TEXTS])
    assert {k: b"".join(i for _, i in sorted(v)) for k, v in whole.items()} == {k: i + b"\x01\0\0\0" for k, i in zip(TEXTS, ids, strict=True)}
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
    assert sum(sum(n for _, n in parts) != 64 for parts in sequences.values()) <= 1


def test_rank_file_gives_the_ids_of_the_tokenizer_file():
    folder = os.environ["TOKENIZER_DIR"]
    texts = [*TEXTS.values(), None, " a  b\n\nc \t d\x85x  ", "　x  !\x1cy ", "don't  stop<|endoftext|>now é"]
    ranks, library = (tokens.encoder(os.path.join(folder, f"byte_bpe_50k.{kind}")) for kind in ("tiktoken", "json"))
    assert ranks.encode(texts) == library.encode(texts)


def test_columns_and_lists_of_texts_have_the_same_ids():
    encode = tokens.encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).encode
    texts = ["one", None, "", "x　 y é b", "\x85 a  b", " ", "tail ", "one two"]
    assert encode(pa.array(texts).slice(1)) == encode(texts)[1:] == [b"".join(encode([t])) for t in texts[1:]]
    # three-byte white space before a blank belongs to the same piece
    assert tokens.piece_starts(np.frombuffer("x　 y é b".encode(), np.uint8)).tolist() == [6, 9]


def test_words_have_the_ids_of_whole_texts():
    """Against the tokenizers library, on made-up mixtures of characters that it treats differently."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    signs = ["'", "'", "'s", "'LL", " 're", '"', ".", ",", "=<", "<|endoftext|>", "</w>", " ", " ", "\n", "\t", "\x1c", "\0", "\x85", "　"]
    letters = [*"absTIK01éß€中½", "İ", "K", "́", "̇", "̈", "̸"]
    rng = random.Random(3)
    texts = ["".join(rng.choices(signs + letters, k=rng.randrange(20))) for _ in range(20_000)] + [*TEXTS.values(), "", "İİ ab"]
    found = tokens.encoder(path).encode([*texts, None])
    assert found == [np.array(e.ids, "<u4").tobytes() for e in library.encode_batch([*texts, ""], add_special_tokens=False)]


def test_a_word_is_encoded_once_whatever_its_case_and_the_signs_beside_it(monkeypatch):
    encoder = tokens.encoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    encoded, encode = [], encoder.encode_pieces
    monkeypatch.setattr(encoder, "known", {})
    monkeypatch.setattr(encoder, "encode_pieces", lambda pieces: encoded.extend(pieces) or encode(pieces))
    encoder.encode(["Harbour harbour, (HARBOUR)", '"harbour" harbour.\nHarbour'])
    assert [p for p in encoded if "arbour" in p.lower()] == ["harbour"]


def test_token_id_files_round_trip(spark, documents, no_documents, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    id_files.write_ids(documents, str(tmp_path / "ids"), path, end=2)
    start = 0
    found = sorted(id_files.read_ids(spark, str(tmp_path / "ids")).collect())
    for row, ids in zip(found, tokens.encoder(path).encode([TEXTS[k] for k in sorted(TEXTS)]), strict=True):
        assert row.start == start and bytes(row.ids) == ids + b"\x02\0\0\0"
        start += len(row.ids) // 4
    id_files.write_ids(no_documents, str(tmp_path / "none"), path, end=2)
    assert id_files.read_ids(spark, str(tmp_path / "none")).count() == 0


@pytest.mark.parametrize("ids", [[], [65535], [7] * 3000, list(range(0, 65536, 13)), [zlib.crc32(bytes([n % 251])) % 900 for n in range(9000)]])
def test_range_coder_round_trip_and_checksum(ids):
    block = id_files.encode_block(np.array(ids, np.int64))
    assert id_files.decode_block(block).tolist() == ids
    with pytest.raises(ValueError, match="damaged"):
        id_files.decode_block(block[:4] + b"\x01\x02\x03\x04" + block[8:])


def test_sharding_is_even_and_stable(spark):
    names = [f"s{n}" for n in range(10)]
    table = sharding.lookup_table(names, 1009)
    sizes = Counter(table)
    assert max(sizes.values()) - min(sizes.values()) <= 1
    fewer = sharding.lookup_table(names[:-1], 1009)
    moved = sum(a != b for a, b in zip(table, fewer, strict=True) if a != 9)
    assert moved < 0.2 * len(table)
    rows = spark.createDataFrame([(n % 50 or None, "x") for n in range(500)], "k long, shard string")
    placed = sharding.place(rows, "k", names)
    assert placed.count() == 500 and placed.select("k", "shard").distinct().count() == 50


def test_shards_hold_every_row_also_of_a_key_with_half_of_them(spark, tmp_path):
    rows = [(0 if n % 2 else n, f"text {n}") for n in range(2000)] + [(None, None)]
    placed = sharding.place(spark.createDataFrame(rows, "k long, text string"), "k", [f"s{n}" for n in range(7)])
    sharding.write_shards(placed, str(tmp_path / "shards"))
    back = spark.read.schema(placed.schema).parquet(str(tmp_path / "shards"))
    assert sorted(map(str, back.collect())) == sorted(map(str, placed.collect())) and back.count() == len(rows)
    assert back.groupBy("k").agg(F.count_distinct("shard").alias("n")).filter("n > 1").count() == 0
