import random
import struct
import subprocess
import sys
from itertools import product

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted_by_id, make_documents_df
from wattloom.llm import queries
from wattloom.llm.piece_search import MAX_VECTORIZED_LENGTH, PieceSearch, code_points
from wattloom.llm.sentence_pieces import (
    BYTE_PAIR,
    CONTROL,
    NORMAL,
    UNIGRAM,
    UNKNOWN,
    SentencePieceModel,
)
from wattloom.llm.vocabulary_files import resolve_vocabulary_path

TEXT_FRAGMENTS = [
    "The",
    "ing",
    "tion",
    " ",
    " ",
    "  ",
    " " * 19,
    "\n",
    "\r\n",
    "\t",
    "<s>",
    "<0x41>",
    "▁",
    "12",
    "...",
    "🦜",
    "é",
]


def build_model_file(pieces: list[tuple[str, float, int]], model_type: int) -> bytes:
    """Serialize a SentencePiece model with a synthetic vocabulary, no byte fallback and default whitespace handling."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    entries = [
        encode_field(1, text.encode()) + struct.pack("<BfBB", 0x15, score, 0x18, kind)
        for text, score, kind in pieces
    ]
    return (
        b"".join(encode_field(1, entry) for entry in entries)
        + encode_field(2, bytes([0x18, model_type]))
        + encode_field(3, b"")
    )


def assert_matches_sentencepiece(spark, path: str, texts: list) -> None:
    model = SentencePieceModel.load(spark, path)
    reference = SentencePieceProcessor(model_file=path)
    rows = collect_sorted_by_id(
        model.decode(
            model.encode(
                make_documents_df(spark, texts).withColumn("piece_ids", lit("replaced"))
            )
        )
    )
    expected = reference.encode([text or "" for text in texts])
    assert [row.piece_ids for row in rows] == expected
    assert [row.decoded for row in rows] == [reference.decode(ids) for ids in expected]
    assert all(row.round_trip == (row.decoded == (row.text or "")) for row in rows)


def test_bpe_model_matches_sentencepiece(spark):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *("".join(rng.choices(TEXT_FRAGMENTS, k=10)) for _ in range(2000)),
    ]
    texts += [
        "".join(chr(rng.randrange(0x3000)) for _ in range(15)) for _ in range(500)
    ]
    texts += [
        part * size
        for part in ("a", "=", " ", "the")
        for size in range(1, 2 * MAX_VECTORIZED_LENGTH)
    ]
    assert_matches_sentencepiece(
        spark, resolve_vocabulary_path(queries.PIECE_VOCABULARY), texts
    )


@pytest.mark.parametrize(
    "model_type", [UNIGRAM, BYTE_PAIR], ids=["unigram", "byte pair"]
)
def test_matches_sentencepiece_with_random_scores_and_pieces_spanning_whitespace(
    spark, tmp_path, model_type
):
    rng = random.Random(model_type)
    ngrams = rng.sample(
        ["".join(chars) for size in (2, 3, 4) for chars in product("ab▁", repeat=size)],
        70,
    )
    pieces = [("<unk>", 0.0, UNKNOWN), ("<s>", 0.0, CONTROL)]
    pieces += [
        (piece, -rng.randrange(1, 1 << 12) / 256, NORMAL) for piece in [*"ab▁", *ngrams]
    ]
    (tmp_path / "toy.model").write_bytes(build_model_file(pieces, model_type))
    texts = [
        "".join(rng.choices("aaabbb  z", k=rng.randrange(30))) for _ in range(1000)
    ]
    texts += [
        "".join(rng.choices("ab", k=size)) for size in range(2 * MAX_VECTORIZED_LENGTH)
    ]
    assert_matches_sentencepiece(spark, str(tmp_path / "toy.model"), texts)


def test_all_empty_texts_produce_no_pieces(spark):
    assert_matches_sentencepiece(
        spark, resolve_vocabulary_path(queries.PIECE_VOCABULARY), [None, "", ""]
    )


def test_encode_and_verify_uses_single_arrow_eval_python_node(spark, capsys):
    queries.encode_and_verify(make_documents_df(spark, ["Hello you"])).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_pickled_search_runs_without_wattloom_installed():
    search = PieceSearch({"a": -2.0, "b": -3.0, "ab": -1.0}, is_byte_pair=True)
    pickled = cloudpickle.dumps(
        lambda: search.segment(code_points("bab"), np.array([0, 3]))[0].tolist()
    )
    script = "import pickle, sys; sys.modules['wattloom'] = None; print(pickle.load(sys.stdin.buffer)())"
    assert (
        subprocess.check_output([sys.executable, "-c", script], input=pickled).strip()
        == b"[1, 2]"
    )


def test_decode_handles_edge_case_ids_and_empty_input(spark):
    model = SentencePieceModel.load(
        spark, resolve_vocabulary_path(queries.PIECE_VOCABULARY)
    )
    hello_ids = SentencePieceProcessor(model_proto=model.serialized).encode("Hello you")
    id_lists = [
        None,
        [],
        [1, *hello_ids, 2],
        [*hello_ids, 32000],
        [None],
        [-1],
        [3 + 0xC3],
        [2],
    ]
    df = spark.createDataFrame(
        list(enumerate(id_lists)), "doc_id long, piece_ids array<int>"
    )
    assert [row.decoded for row in collect_sorted_by_id(model.decode(df))] == [
        None,
        "",
        "Hello you",
        None,
        None,
        None,
        "�",
        "",
    ]
    assert model.decode(model.encode(make_documents_df(spark, []))).collect() == []


def test_job_encodes_and_round_trips_every_document(
    spark, sample_dir, sample_documents
):
    reference = SentencePieceProcessor(
        model_file=resolve_vocabulary_path(queries.PIECE_VOCABULARY)
    )
    expected = [
        (ids, len(ids), True) for ids in reference.encode(list(sample_documents.text))
    ]
    assert [
        row[1:]
        for row in collect_sorted_by_id(
            queries.encode_sentence_pieces(spark, sample_dir)
        )
    ] == expected
