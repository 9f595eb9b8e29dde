"""Token counts, token alignment and importance resampling against plain versions."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tests.conftest import data_root
from tillbook.llm import importance, jobs, text_pieces, token_alignment, token_prefixes
from tillbook.llm.text_pieces import Remembered

# Made-up texts: odd white space, endings, other scripts, names of special tokens, a new letter.
PARTS = [" ", "  ", "\n", "\t", "\x1c", "　", "'s", "'", "re", "ll", "don", "word", "ing", "hous", "e", "é", "日本", "-", "--", "12",
         "<|endoftext|>", "<|endof", "<s>", "<0x41>", "▁", "\x00", "\U0001F600", "՘"]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def location(request) -> str:
    return f"{data_root()}/{request.param}"


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], jobs.BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def pieces() -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], jobs.PIECE_TOKENIZER))


def made_up_texts(count: int) -> list[str]:
    draw = random.Random(7)
    return ["".join(draw.choices(PARTS, k=draw.randint(1, 12))) for _ in range(count)]


def documents(spark, location: str) -> dict:
    return {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{location}/documents.parquet").collect()}


def test_counts_of_every_beginning(tokenizer):
    spec = tokenizer.to_str()
    counter = token_prefixes.PrefixCounter(spec, text_pieces.newer_characters(spec))
    for text in made_up_texts(3000):
        lengths = [len(tokenizer.encode(text[:n + 1], add_special_tokens=False).ids) for n in range(len(text))]
        assert np.cumsum(counter.steps(text)).tolist() == lengths, repr(text)


@pytest.mark.parametrize("text", ["a" * 1_000_000, " " * 1_000_000, "ab-" * 300_000, "<|endoftext|>" * 50_000])
def test_long_texts_are_counted_whole(tokenizer, text):
    counter = token_prefixes.PrefixCounter(tokenizer.to_str(), "")
    assert counter.steps(text).sum(dtype=np.int64) == len(tokenizer.encode(text, add_special_tokens=False).ids)


def test_token_counts_and_budgets(spark, location, tokenizer):
    rows = {r["doc_id"]: r for r in jobs.token_counts(spark, location).collect()}
    texts = documents(spark, location)
    assert rows.keys() == texts.keys()
    for doc_id, text in texts.items():
        text = text or ""
        n_tokens, fitting = len(tokenizer.encode(text, add_special_tokens=False).ids), rows[doc_id]["fitting_chars"]
        assert tuple(rows[doc_id])[:4] == (doc_id, len(text.encode()), n_tokens, n_tokens > 1024)
        assert len(tokenizer.encode(text[:fitting], add_special_tokens=False).ids) <= 1024
        assert fitting == len(text) or len(tokenizer.encode(text[:fitting + 1], add_special_tokens=False).ids) > 1024


def test_tokens_of_a_beginning(spark, tokenizer):
    docs = spark.createDataFrame([(1, "Hello world, hello", 7), (2, None, 3), (3, "", 0)], "doc_id long, text string, n int")
    counted = token_prefixes.count_prefixes(docs, tokenizer.to_str()).join(docs.withColumnRenamed("doc_id", "id"), "id")
    found = counted.select("id", token_prefixes.tokens_up_to("token_steps", "n")).collect()
    assert dict(map(tuple, found)) == {1: len(tokenizer.encode("Hello w").ids), 2: 0, 3: 0}


def token_bytes(pieces, number: int) -> bytes:
    return bytes([int(pieces.id_to_piece(number)[3:5], 16)]) if pieces.is_byte(number) else pieces.id_to_piece(number).replace("▁", " ").encode()


def aligned_plainly(text, tokenizer, pieces):
    """Groups as (ids, ids), or none for a text that does not come back byte by byte."""
    if not text:
        return []
    first = [(i, len(tokenizer.id_to_token(i))) for i in tokenizer.encode(" " + text, add_special_tokens=False).ids]
    second = [(i, token_bytes(pieces, i)) for i in pieces.encode(text)]
    if b"".join(b for _, b in second) != (" " + text).encode():
        return []
    second = [(i, len(b)) for i, b in second]
    groups, a, b, at_a, at_b = [], [], [], 0, 0
    while first or second:
        if at_a <= at_b:
            (i, n), *first = first
            a.append(i)
            at_a += n
        else:
            (i, n), *second = second
            b.append(i)
            at_b += n
        if at_a == at_b:
            groups.append((a, b))
            a, b = [], []
    return groups


def test_alignment_of_odd_texts(tokenizer, pieces):
    tokenizer.encode_special_tokens = True
    spec = tokenizer.to_str()
    aligner = token_alignment.Aligner(spec, pieces.serialized_model_proto())
    for text in made_up_texts(3000):
        groups = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in aligned_plainly(text, tokenizer, pieces))
        assert token_alignment.groups_text(aligner.align(text), 50257) == groups, repr(text)
    long = "\n" * 500_000 + "x"
    assert aligner.align(long).first.tolist() == tokenizer.encode(" " + long).ids
    tokenizer.encode_special_tokens = False


def test_tokenizer_alignment(spark, location, tokenizer, pieces):
    rows = {r["doc_id"]: r for r in jobs.tokenizer_alignment(spark, location).collect()}
    short = {i: t for i, t in documents(spark, location).items() if len(t or "") < 5_000}
    whole = len(short) == len(rows)
    tokenizer.encode_special_tokens = True
    groups = {i: aligned_plainly(t, tokenizer, pieces) for i, t in short.items()}
    tokenizer.encode_special_tokens = False
    counts = Counter((a[-1], b[-1]) for g in groups.values() for a, b in g)
    highest = defaultdict(int)
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    for doc_id, found in groups.items():
        row = rows[doc_id]
        listed = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in found)
        assert row["groups_sha256"] == (hashlib.sha256(listed.encode()).hexdigest() if found else "")
        assert (row["n_a"], row["n_b"]) == (sum(len(a) for a, _ in found), sum(len(b) for _, b in found))
        assert row["n_groups"] == row["n_links"] == len(found)
        if whole:
            links = [(a[-1], b[-1]) for a, b in found]
            assert row["count_sum"] == sum(counts[link] for link in links)
            assert row["n_best"] == sum(counts[link] == highest[link[1]] for link in links)


def test_perfect_hash_has_no_gaps_and_knows_its_keys():
    keys = np.random.default_rng(3).integers(0, 1 << 40, 5000).astype(np.uint64)
    places = token_alignment.PerfectHash(keys)
    distinct = np.unique(keys)
    assert sorted(places.numbers(distinct).tolist()) == list(range(len(distinct)))
    assert (places.numbers(distinct + np.uint64(1 << 41)) == -1).all()


def test_benchmark_like_documents(spark, location):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    texts = documents(spark, location)
    corpus, target = (Counter(zlib.crc32(w.encode()) % 10_000 for t in texts for w in words(t))
                      for texts in (texts.values(), [r["text"] for r in spark.read.parquet(f"{location}/benchmark.parquet").collect()]))
    n_corpus, n_target = sum(corpus.values()), sum(target.values())
    expected = {}
    for doc_id, text in texts.items():
        found = words(text)
        gains = [math.floor(1000 * math.log((target[b] + 1) * (n_corpus + 10_000) / ((corpus[b] + 1) * (n_target + 10_000))))
                 for b in (zlib.crc32(w.encode()) % 10_000 for w in found)]
        weight = sum(gains) // max(len(gains), 1)
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        expected[doc_id] = [doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    eligible = sorted((e for e in expected.values() if e[1] >= 20), key=lambda e: (-e[3], e[0]))
    for rank, row in enumerate(eligible[:len(eligible) // 10], 1):
        row[4] = rank
    assert {r["doc_id"]: list(r) for r in jobs.benchmark_like_documents(spark, location).collect()} == expected


def test_quickselect_with_ties_and_repeated_rows(spark):
    values = [(-(i % 7), i % 50) for i in range(1000)]
    keys = spark.createDataFrame([(v,) for v in values], "key struct<falling: long, id: long>")
    for k in (1, 2, 500, 999, 1000):
        below = keys.where(keys["key"] < importance.kth_key(keys, k)).count()
        upto = keys.where(keys["key"] <= importance.kth_key(keys, k)).count()
        assert below < k <= upto
    assert [r["rank"] for r in importance.ranked(keys).orderBy("rank").collect()] == list(range(1, 1001))


def test_repeated_rows_fill_no_more_than_the_room(spark):
    docs = spark.createDataFrame([(1, "one two three")] * 10 + [(None, None), (None, "word " * 9)], "doc_id long, text string")
    rows = importance.resample(docs, docs.limit(0), percent=50, least_words=3, most_words=2).collect()
    assert len(rows) == 12 and sorted(r["rank"] for r in rows if r["rank"]) == [1, 2, 3, 4, 5]
    assert {r["n_features"] for r in rows} == {5, 0, 17}


def test_few_pieces_of_text_are_remembered():
    """Every worker of an executor keeps its own, so they have to stay small together."""
    pieces = Remembered(str.encode)
    for number in range(400_000):
        pieces[str(number)]
    assert len(pieces) + len(pieces.older) <= 200_000 and pieces["7"] == b"7"


def test_pieces_that_come_once_displace_no_others():
    asked = []
    pieces = Remembered(lambda piece: asked.append(piece) or piece.encode())
    common = [f"word{number}" for number in range(100)]
    pieces.joined(common * 2)
    pieces.joined([str(number) for number in range(300_000)])
    asked.clear()
    pieces.joined(common)
    assert len(asked) < 5
