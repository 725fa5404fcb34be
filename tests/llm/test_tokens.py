"""Encoding, packing and counting agree with the public tokenizer libraries."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from linkgraph.llm import bpe, packing, textarrays, token_counts


def test_automaton_encodes_like_the_library(vocabulary):
    path = vocabulary("byte_bpe_50k.json")
    random.seed(3)
    signs = [" ", " ", "\n", "'", "s", "t", "re", "l", "a", "aa", "é", "1", "!", "<", "　", "\t", "日", "🙂", "<|endoftext|>"]
    texts = ["".join(random.choices(signs, k=random.randint(0, 40))) for _ in range(3000)] + ["a" * 400, "=" * 300 + " " * 200 + "x"]
    encoded = bpe.automaton(path).encode(*textarrays.text_bytes(pa.array(texts)))
    ends = np.append(0, np.cumsum(encoded.lengths()))
    ids = encoded.token_ids().tolist()
    library = [x.ids for x in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert [ids[a:b] for a, b in zip(ends[:-1], ends[1:])] == library


def test_texts_survive_the_round_trip(odd_docs, no_docs, vocabulary):
    path = vocabulary("byte_bpe_50k.json")
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    assert {r.doc_id: r.decoded for r in bpe.encode_texts(odd_docs, path).collect()} == texts
    assert bpe.round_trip_digests(no_docs, path).count() == 0


@pytest.mark.parametrize("limit", [1, 8, 64])
def test_sequences_are_gapless_and_hold_every_token(odd_docs, vocabulary, limit):
    path = vocabulary("byte_bpe_50k.json")
    coder = Tokenizer.from_file(path)
    pieces = packing.pack(packing.token_pieces(odd_docs, path, limit, 0), limit).toPandas()
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    for doc, rows in pieces.sort_values("piece").groupby("doc_id"):
        ids = coder.encode(texts[doc], add_special_tokens=False).ids + [0]
        assert rows["length"].sum() == len(ids)
        for row in rows.itertuples():
            assert row.ids_crc32 == zlib.crc32(np.array(ids[row.start : row.start + row.length], "<u4").tobytes())
    for _, rows in pieces.sort_values("offset").groupby("sequence_id"):
        assert list(rows["offset"]) == [0, *np.cumsum(rows["length"])[:-1]] and rows["length"].sum() <= limit


def test_packing_places_every_piece_near_the_lower_bound():
    lengths = np.minimum(2048, np.random.default_rng(1).lognormal(6.3, 0.9, 20_000).astype(int) + 1)
    counts = np.bincount(lengths, minlength=2049)
    left = counts.copy()
    patterns = packing.fix_dominant(left, 2048) + packing.best_fit(left, 2048)
    placed = np.zeros(2049, int)
    for held, times in patterns:
        assert sum(held) <= 2048
        np.add.at(placed, list(held), times)
    assert (placed == counts).all()
    assert sum(times for _, times in patterns) <= 1.01 * lengths.sum() / 2048


@pytest.mark.parametrize("broadcast", [1, 1000])
def test_counts_equal_the_library(odd_docs, no_docs, vocabulary, broadcast):
    path = vocabulary("word_bpe_49k.json")
    coder = Tokenizer.from_file(path)
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(odd_docs, path, 10, broadcast).collect()}
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    assert got == {i: (len(t.encode()), len(coder.encode(t, add_special_tokens=False).ids)) for i, t in texts.items()}
    assert token_counts.count_tokens(no_docs, path).count() == 0
