"""Test token counting and sequence packing against reference tokenizers run on unsplit texts."""

import json
import math
import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers

from spokehouse.llm import queries, tokenizing
from spokehouse.llm.packing import (
    assemble_sequences,
    pack_pieces,
    plan_packs,
    tokenize_into_pieces,
)
from spokehouse.llm.tokenizing import Encoder, Tokenizer, with_token_counts
from tests.builders import make_df, read_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_texts_with_duplicates,
    with_conflicting_columns,
    with_edge_case_ids,
)
from tests.support import collect_sorted_tuples

PIECES_SCHEMA = "position bigint, start bigint, length bigint"
EDGE_CASE_PARTS = [
    *"     ab.1'▁\n\t\r  　\x85\x1ćéΣİ東\U0001f6b2",
    "'s",
    "the",
    "<|endoftext|>",
    "</s>",
]


def load_reference_tokenizer(name: str):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_file=path).encode
    tokenizer = tokenizers.Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("remembered_bytes", [0, 2_000, 1 << 20])
@pytest.mark.parametrize(
    "name", ["piece_bpe_32k.model", "word_bpe_49k.json", "byte_bpe_50k.json"]
)
def test_splitting_preserves_token_ids(monkeypatch, name, remembered_bytes):
    tokenizer = Tokenizer.load(name)
    rng = random.Random(0)
    assert tokenizer.splits_safely
    for constant, size in {
        "_SHARING_BYTES": 30_000,
        "BATCH_BYTES": 4_000,
        "_CALL_BYTES": 500,
    }.items():
        monkeypatch.setattr(tokenizing, constant, size)
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", remembered_bytes)
    encoder = Encoder(tokenizer)
    reference_encode = load_reference_tokenizer(name)
    random_texts = [
        "".join(rng.choices(EDGE_CASE_PARTS, k=rng.randint(0, 12)))
        for _ in range(8_000)
    ]
    for texts in (random_texts + EDGE_CASE_TEXTS[1:], ["", ""]):
        column, expected = pa.array(texts, pa.binary()), list(
            map(reference_encode, texts)
        )
        assert [
            ids for batch in encoder.ids(column) for ids in batch.as_lists().to_pylist()
        ] == expected
        assert encoder.counts(column).tolist() == list(map(len, expected))


def test_caches_only_most_frequent_parts(monkeypatch):
    encoder = Encoder(Tokenizer.load(queries.PACKING_TOKENIZER))
    encoded_parts = []
    original_encode = encoder._encode
    monkeypatch.setattr(
        encoder,
        "_encode",
        lambda parts: encoded_parts.extend(parts) or original_encode(parts),
    )
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", len(" often"))
    for text in (b" rare often often", b" often rare", b" often"):
        encoder.counts(pa.array([text]))
    assert encoded_parts == [" rare", " often", " rare"]


def test_skips_splitting_when_unsafe_for_tokenizer(tmp_path):
    config = json.loads(
        Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_bytes()
    )
    config["normalizer"] = {"type": "Strip", "strip_left": True, "strip_right": True}
    (tmp_path / "stripping.json").write_text(json.dumps(config))
    tokenizer = Tokenizer.load("stripping.json", str(tmp_path))
    (ids,) = Encoder(tokenizer).ids(pa.array([b" one two three "]))
    assert ids.values.tolist() == load_reference_tokenizer("byte_bpe_50k.json")(
        "one two three"
    )


def test_counts_tokens_for_edge_case_rows(cluster):
    rows = with_edge_case_ids(generate_texts_with_duplicates(12))
    name = queries.COUNTING_TOKENIZER
    counts_df = with_token_counts(documents(cluster, rows), Tokenizer.load(name))
    encode = load_reference_tokenizer(name)
    expected = Counter(
        (doc_id, len(encode(text or "")), "clash") for doc_id, text in rows
    )
    assert (
        Counter(collect_sorted_tuples(counts_df, "doc_id", "n_tokens", "token"))
        == expected
    )
    assert (
        with_token_counts(documents(cluster, []), Tokenizer.load(name)).collect() == []
    )


def test_token_count_query_matches_reference(spark, small_dir):
    encode = load_reference_tokenizer(queries.COUNTING_TOKENIZER)
    rows = read_rows(small_dir, "documents")
    sizes = [
        (row["doc_id"], len(row["text"].encode()), len(encode(row["text"])))
        for row in rows
    ]
    assert collect_sorted_tuples(queries.token_counts(spark, small_dir)) == sorted(
        (*row, row[2] > 4096) for row in sizes
    )


def test_plan_assigns_longest_piece_to_shortest_pack_first():
    assert plan_packs({7: 2, 6: 1, 3: 2, 1: 1}, capacity=10) == [
        (7, 1, 2, 0, 0),
        (6, 1, 1, 2, 0),
        (3, 1, 1, 2, 6),
        (3, 2, 1, 0, 7),
        (1, 1, 1, 1, 7),
    ]


@pytest.mark.parametrize(
    "histogram",
    [
        {64: 10**12},
        {length: 10**12 // (200 + length) for length in range(1, 1025)},
        {1024: 5, 1: 3000},
    ],
)
def test_plan_size_and_padding_stay_bounded_at_scale(histogram):
    plan = plan_packs(histogram, capacity=1024)
    placed_counts = Counter()
    for placement in plan:
        assert (
            placement.first_rank == placed_counts[placement.length] + 1
            and placement.offset + placement.length <= 1024
        )
        placed_counts[placement.length] += placement.pieces
    assert placed_counts == histogram and len(plan) < 50_000
    min_sequences = math.ceil(
        sum(length * count for length, count in histogram.items()) / 1024
    )
    assert (
        max(placement.first_sequence + placement.pieces for placement in plan)
        <= 1.005 * min_sequences
    )


def test_packing_round_trips_edge_case_rows(cluster):
    rows = with_edge_case_ids(
        generate_texts_with_duplicates(13)
        + ["a " * 255, "a " * 256]
        + ["one hot length"] * 100
    )
    pieces_df = tokenize_into_pieces(
        documents(cluster, rows),
        Tokenizer.load(queries.PACKING_TOKENIZER),
        capacity=256,
        end_id=2,
    )
    packed_df = pack_pieces(with_conflicting_columns(pieces_df), capacity=256)
    sequence_rows = assemble_sequences(packed_df).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in sequence_rows
    }
    unpacked_pieces = Counter(
        (
            row.doc_id,
            row.start,
            row.doc_tokens,
            *sequences[row.sequence_id][row.offset : row.offset + row.length],
        )
        for row in packed_df.where("rank = 'clash'").collect()
    )
    encode = load_reference_tokenizer(queries.PACKING_TOKENIZER)
    docs_with_eos = [(doc_id, [*encode(text or ""), 2]) for doc_id, text in rows]
    assert unpacked_pieces == Counter(
        (doc_id, start, len(ids), *ids[start : start + 256])
        for doc_id, ids in docs_with_eos
        for start in range(0, len(ids), 256)
    )
    lengths = list(map(len, sequences.values()))
    assert max(lengths) <= 256 and sum(lengths) == sum(
        len(ids) for _, ids in docs_with_eos
    ) > 0.99 * 256 * len(lengths)


def test_sequences_follow_training_order(spark):
    rng = random.Random(1)
    pieces_df = make_df(
        spark,
        [(position, 0, rng.randint(1, 16)) for position in range(8_000)],
        PIECES_SCHEMA,
    )
    assignments = np.array(
        collect_sorted_tuples(
            pack_pieces(pieces_df, capacity=16), "position", "sequence_id"
        )
    )
    assert len(assignments) == 8_000 and set(assignments[:, 1]) == set(
        range(assignments[:, 1].max() + 1)
    )
    assert np.abs(np.diff(assignments / assignments.max(axis=0))).max() < 0.1


def test_packing_handles_empty_input_and_rejects_oversized_pieces(spark):
    tokenizer = Tokenizer.load(queries.PACKING_TOKENIZER)
    assert (
        pack_pieces(
            tokenize_into_pieces(documents(spark, []), tokenizer, 8, 2), 8
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="from 1 to 8"):
        pack_pieces(make_df(spark, [(1, 0, 9)], PIECES_SCHEMA), 8)


def test_packing_query_matches_reference(spark, small_dir):
    encode = load_reference_tokenizer(queries.PACKING_TOKENIZER)
    sequence_lengths = defaultdict(int)
    ids_by_doc = {
        row["doc_id"]: np.array([*encode(row["text"]), 2], "<u4")
        for row in read_rows(small_dir, "documents")
    }
    for piece in queries.packed_pieces(spark, small_dir).orderBy("offset").collect():
        token_ids = ids_by_doc[piece.doc_id]
        assert (piece.doc_tokens, piece.ids_crc32) == (
            len(token_ids),
            zlib.crc32(token_ids[piece.start :][: piece.length]),
        )
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= 4096
    assert (
        sum(sequence_lengths.values())
        == sum(map(len, ids_by_doc.values()))
        > 0.97 * 4096 * len(sequence_lengths)
    )
