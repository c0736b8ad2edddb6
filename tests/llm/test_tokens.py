"""Encoding, packing and token files: exact round trips."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from marketlake.llm import packing, token_files
from marketlake.llm.tokens import TextEncoder

_ENCODER = {}


def _encoder(tokenizer):
    return _ENCODER.setdefault(tokenizer, TextEncoder(tokenizer, cached_words=64))


@given(text=st.text(alphabet=" \n\tab.,'s!1ßé漢　\x1c|<>", max_size=40))
@settings(max_examples=400, deadline=None)
def test_words_encode_as_whole_texts_do(text):
    import os

    encoder = _encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert encoder.encode(text) == encoder.starts.whole(text)


def test_special_tokens_in_a_text_are_those_of_the_library(tokenizer):
    plain = Tokenizer.from_file(tokenizer)
    special = [token.content for token in plain.get_added_tokens_decoder().values()]
    assert special
    for text in (f"One{special[0]}two words", special[0], f" {special[0]} \n{special[0]}", "nothing special"):
        ids = np.frombuffer(_encoder(tokenizer).encode(text), "<u4").tolist()
        assert ids == plain.encode(text, add_special_tokens=False).ids


def _expected(odd_docs, tokenizer, end):
    encoder = _encoder(tokenizer)
    end = np.array([end], "<u4").tobytes()
    rows = [(r.doc_id, encoder.starts.whole(r.text or "") + end) for r in odd_docs.collect()]
    return sorted(rows, key=str)


def test_packed_sequences_hold_every_id_once(spark, odd_docs, tokenizer):
    pieces = packing.pack(odd_docs, tokenizer, length=100).collect()
    pieces.sort(key=lambda r: (r.sequence_id, r.offset))
    assert [r.sequence_id * 100 + r.offset for r in pieces] == [
        sum(r.length for r in pieces[:k]) for k in range(len(pieces))
    ]
    texts = []
    for r in pieces:
        if r.start == 0:
            texts.append((r.doc_id, b""))
        texts[-1] = (r.doc_id, texts[-1][1] + r.ids)
        assert len(r.ids) == 4 * r.length
    assert sorted(texts, key=str) == _expected(odd_docs, tokenizer, 0)
    full = packing.sequences(packing.pack(odd_docs, tokenizer, length=100))
    assert sorted(len(r.ids) for r in full.collect())[1] == 400
    assert packing.pack(odd_docs.limit(0), tokenizer).count() == 0


def test_token_files_round_trip(spark, odd_docs, tokenizer, scratch_dir):
    token_files.write_token_files(odd_docs, f"{scratch_dir}/files", tokenizer)
    rows = sorted(token_files.read_token_files(spark, f"{scratch_dir}/files").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, 0, 1, 2, 3, 3, 4, 5, 6, 7, 8]
    assert [r.start for r in rows] == [sum(r.n_tokens for r in rows[:k]) for k in range(len(rows))]
    assert sorted(((r.doc_id, bytes(r.ids)) for r in rows), key=str) == _expected(odd_docs, tokenizer, 2)
    token_files.write_token_files(odd_docs.limit(0), f"{scratch_dir}/none", tokenizer)
    assert token_files.read_token_files(spark, f"{scratch_dir}/none").count() == 0


@given(counts=st.lists(st.integers(0, 2**40), min_size=1, max_size=200), seed=st.integers(0, 99))
@settings(max_examples=100, deadline=None)
def test_codes_are_short_enough_and_decode(counts, seed):
    counts = np.array(counts)
    lengths = token_files.code_lengths(counts)
    used = np.flatnonzero(counts)
    assert (lengths[used] > 0).all() and lengths.max() <= token_files.MAX_BITS
    assert sum(2.0 ** -int(lengths[i]) for i in used) <= 1
    if len(used):
        ids = np.random.default_rng(seed).choice(used, size=700)
        bits, checkpoints = token_files.encode_bits(ids, lengths, token_files.canonical_codes(lengths)[0])
        decoded = token_files.decode_bits(bits, checkpoints, len(ids), token_files.decode_table(lengths))
        assert (decoded == ids).all()


def test_fibonacci_counts_hit_the_limit():
    counts = np.array([1, 1] + [0] * 40)
    for k in range(2, 42):
        counts[k] = counts[k - 1] + counts[k - 2]
    lengths = token_files.code_lengths(counts)
    assert lengths.max() == token_files.MAX_BITS and (2.0 ** -lengths.astype(float)).sum() <= 1
