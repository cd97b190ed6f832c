"""Test that encoding, packing and the token store reproduce the tokenizer's ids exactly."""

import random
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer

from mailsift.llm.packing import (
    SequencePacker,
    Piece,
    pack_documents,
    build_padded_sequences,
)
from mailsift.llm.queries import TOKENIZER
from mailsift.llm.seekable import CorruptFileError, FrameReader
from mailsift.llm.token_store import read_token_store, write_token_store
from mailsift.llm.tokens import TextEncoder, WordCache, tokenizer_file
from mailsift.llm.words import WHITESPACE_CASED, split_words
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    VOCABULARY,
    collect_sorted,
    documents,
    reference_token_ids,
)

TEXTS = [" ".join(VOCABULARY[n : n + n % 40]) for n in range(100)] + EDGE_CASE_TEXTS


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(tokenizer_file(TOKENIZER), end_id=2)


@pytest.fixture(scope="module")
def expected():
    return reference_token_ids(TEXTS, 2)


def ids_of(row):
    return np.frombuffer(row.ids, "<u4").tolist()


@pytest.mark.parametrize(
    ("name", "cached"), [(TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_encoder_matches_tokenizer(name, cached):
    rng = random.Random(0)
    fragments = [
        *"aZé \n\t\v'.1Σ\u0301\u00a0\x1c",
        "'s",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    texts = [
        "".join(rng.choices(fragments, k=20)) for _ in range(500)
    ] + EDGE_CASE_TEXTS[:-1]
    text_encoder = TextEncoder(tokenizer_file(name), end_id=70_000)
    ids, bounds = text_encoder.encode(pa.array(texts))
    assert [
        part.tolist() for part in np.split(ids, bounds[1:-1])
    ] == reference_token_ids(texts, 70_000, name)
    assert text_encoder.word_by_word == cached


def test_word_cache_handles_collisions_and_overflow():
    tokenizer = Tokenizer.from_file(str(tokenizer_file(TOKENIZER)))
    cache = WordCache(tokenizer, np.dtype("<u2"), n_slots=16, n_ids=150)
    for text in TEXTS[:100]:
        ids, _ = cache.encode(split_words(pa.array([text]), WHITESPACE_CASED))
        assert ids.tolist() == tokenizer.encode(text).ids


def test_best_level_minimises_sum_of_squares():
    packer = SequencePacker(capacity=12, max_padding=0, max_open=99)
    for counts in np.random.default_rng(0).integers(3, size=(40, 11)):
        packer.counts[1:] = counts
        for size in range(1, 13):
            cost_by_level = {}
            for level in range(12 - size, -1, -1):
                new_counts = np.append(packer.counts, 0)
                new_counts[[level, level + size]] += [-1, 1]
                if level == 0 or new_counts[level] >= 0:
                    cost_by_level[level] = (new_counts[1:12] ** 2).sum()
            assert packer.best_level(size) == min(cost_by_level, key=cost_by_level.get)


@pytest.mark.parametrize("max_open", [1, 5, 4096])
def test_sequences_are_nearly_full_and_only_open_sequences_require_splits(max_open):
    sizes = np.random.default_rng(0).integers(1, 101, 3000).tolist()
    packer = SequencePacker(100, 2, max_open)
    open_counts = []

    def generate_pieces():
        for n, size in enumerate(sizes):
            yield Piece(n, size, 0, np.arange(size))
            open_counts.append(packer.counts.sum())

    sequences = list(packer.pack(generate_pieces()))
    lengths = [sum(len(piece.ids) for piece in sequence) for sequence in sequences]
    assert (
        sum(lengths) == sum(sizes) and min(lengths[:-1]) >= 98 and max(lengths) == 100
    )
    assert all(
        piece.ids[0] == piece.start for sequence in sequences for piece in sequence
    )
    n_splits = sum(map(len, sequences)) - len(sizes)
    assert max(open_counts) <= max_open
    assert n_splits <= (
        open_counts[-1] if max(open_counts) < max_open else len(sequences)
    )


def test_packed_pieces_reconstruct_documents_and_sequences(spark, encoder, expected):
    df = documents(spark, TEXTS).selectExpr("*", "0 AS offset", "0 AS ids")
    packed_df = pack_documents(df, encoder, capacity=256, max_padding=3)
    pieces = packed_df.collect()
    tokens_by_doc = defaultdict(list)
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert piece.start == len(tokens_by_doc[piece.doc_id])
        assert (piece.length, piece.doc_tokens) == (
            len(ids_of(piece)),
            len(expected[piece.doc_id]),
        )
        tokens_by_doc[piece.doc_id] += ids_of(piece)
    assert tokens_by_doc == dict(enumerate(expected))
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == len(sequences[piece.sequence_id])
        sequences[piece.sequence_id] += ids_of(piece)
    assert sum(not 253 <= len(ids) <= 256 for ids in sequences.values()) <= 2
    padded = {
        row.sequence_id: ids_of(row)
        for row in build_padded_sequences(packed_df, 256, 9).collect()
    }
    assert padded == {
        sequence_id: ids + [9] * (256 - len(ids))
        for sequence_id, ids in sequences.items()
    }


def test_token_store_round_trips_in_order_and_is_valid_zstandard(
    spark, tmp_path, encoder, expected
):
    folder = tmp_path / "token store"
    df = documents(spark, TEXTS[::-1], range(len(TEXTS))[::-1]).selectExpr(
        "*", "0 AS start"
    )
    write_token_store(df, encoder, str(folder), n_files=3)
    stored = collect_sorted(read_token_store(spark, str(folder)))
    assert list(map(ids_of, stored)) == expected
    assert [row.start + row.n_tokens for row in stored] == list(
        accumulate(map(len, expected))
    )
    compressed = b"".join(file.read_bytes() for file in sorted(folder.glob("*.zst")))
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(compressed, read_across_frames=True)
        .read()
    )
    assert np.frombuffer(decompressed, "<u2").tolist() == [
        token for ids in expected for token in ids
    ]


def test_reads_only_requested_frames_and_detects_corruption(
    spark, tmp_path, encoder, expected
):
    folder = tmp_path / "store"
    write_token_store(documents(spark, TEXTS[:9]), encoder, str(folder), n_files=1)
    [file] = folder.glob("*.zst")
    # Deliberately corrupt the first document's only token id, which follows nine header bytes.
    data = bytearray(file.read_bytes())
    data[9] ^= 1
    file.write_bytes(data)
    requested_df = documents(spark, [None] * 4, [7, 3, 7, 500])
    rows = collect_sorted(read_token_store(spark, str(folder), requested_df))
    assert list(map(ids_of, rows)) == [expected[3], expected[7]]
    assert rows[0].start == sum(map(len, expected[:3]))
    with pytest.raises(CorruptFileError, match="checksum"):
        FrameReader(pa.BufferReader(data)).frame(0)
    with pytest.raises(CorruptFileError, match="seek table"):
        FrameReader(pa.BufferReader(data[:-1]))


@pytest.mark.parametrize(
    "ids", [[], [None, 5, 5]], ids=["no rows", "null and repeated ids"]
)
def test_every_row_is_packed_and_stored(spark, tmp_path, encoder, ids):
    df = documents(spark, ["a"] * len(ids), ids)
    folder = str(tmp_path / "store")
    assert [row.doc_id for row in collect_sorted(pack_documents(df, encoder))] == ids
    write_token_store(df, encoder, folder)
    stored = {
        row.start: row.doc_id for row in read_token_store(spark, folder).collect()
    }
    assert stored == {2 * index: doc_id for index, doc_id in enumerate(ids)}
