"""Test batched Viterbi tokenization against the SentencePiece library and check encode/decode round trips."""

import struct
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from sentencepiece import SentencePieceProcessor

from speedmend.llm.pieces import (
    PieceDecoder,
    PieceEncoder,
    decode_pieces,
    encode_pieces,
)
from speedmend.llm.queries import PIECE_MODEL, document_pieces, tokenizer_path
from tests.frames import make_df, collect_sorted
from tests.llm.texts import generate_fuzz_texts


@pytest.fixture(scope="module")
def content() -> bytes:
    return Path(tokenizer_path(PIECE_MODEL)).read_bytes()


@pytest.fixture(scope="module")
def codec(content) -> tuple[PieceEncoder, PieceDecoder, SentencePieceProcessor]:
    return (
        PieceEncoder(content),
        PieceDecoder(content),
        SentencePieceProcessor(model_proto=content),
    )


def make_unigram_model(scores: dict[str, float], squeeze_spaces: bool = False) -> bytes:
    """Build a serialized unigram model with byte fallback from the given piece scores."""

    def encode_field(field_number: int, body: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(body)]) + body

    def serialize_piece(text: str, score: float, piece_type: int) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type]),
        )

    pieces = [
        serialize_piece("<unk>", 0, 2),
        *[serialize_piece(f"<0x{byte:02X}>", 0, 6) for byte in range(256)],
    ]
    pieces += [serialize_piece(text, score, 1) for text, score in scores.items()]
    return (
        b"".join(pieces)
        + encode_field(2, b"\x18\x01\x98\x02\x01")
        + encode_field(3, bytes([0x18, 1, 0x20, squeeze_spaces]))
    )


def test_bpe_encoding_matches_sentencepiece(codec):
    encoder, _, reference = codec
    runs = [
        unit * count
        for unit in (" ", "a", "ab", "=", "-", " x", "中")
        for count in (*range(40), 3000)
    ]
    texts = generate_fuzz_texts(1500) + runs + [f"a{run}b" for run in runs]
    assert encoder.encode(pa.array(texts)).to_pylist() == reference.encode(texts)


def test_encoding_random_piece_pairs_matches_sentencepiece(codec):
    encoder, _, reference = codec
    pieces = [reference.id_to_piece(piece_id) for piece_id in range(len(reference))]
    texts = [
        left + right
        for left, right in zip(pieces, Random(0).sample(pieces, len(pieces)))
    ]
    assert encoder.encode(pa.array(texts)).to_pylist() == reference.encode(texts)


@settings(deadline=None, database=None, derandomize=True)
@given(
    strategies.lists(
        strategies.text(strategies.characters(codec="utf-8", exclude_characters="▁"))
    )
)
def test_arbitrary_text_round_trips(codec, texts):
    encoder, decoder, _ = codec
    assert (
        decoder.decode(encoder.encode(pa.array(texts, pa.string()))).to_pylist()
        == texts
    )


def test_decoding_random_ids_matches_sentencepiece(codec):
    _, decoder, reference = codec
    rng = Random(1)
    id_sequences = [
        [rng.randrange(rng.choice([5, 300, 32000])) for _ in range(length % 9)]
        for length in range(3000)
    ]
    assert decoder.decode(pa.array(id_sequences)).to_pylist() == [
        reference.decode(ids) for ids in id_sequences
    ]


def test_unigram_model_selects_most_likely_segmentation():
    rng = Random(2)
    pieces = {
        rng.choice(["", "▁"]) + "".join(rng.choices("abc", k=rng.randint(1, 4)))
        for _ in range(90)
    }
    model = make_unigram_model(
        {piece: -rng.randrange(64, 640) / 64 for piece in sorted(pieces | set("▁abc"))}
    )
    texts = ["".join(rng.choices("aabbcc é", k=rng.randint(0, 40))) for _ in range(500)]
    ids = PieceEncoder(model).encode(pa.array(texts))
    assert ids.to_pylist() == SentencePieceProcessor(model_proto=model).encode(texts)
    assert PieceDecoder(model).decode(ids).to_pylist() == texts


def test_score_ties_prefer_longer_last_piece():
    model = make_unigram_model({"▁": -1, "a": -1, "aa": -2})
    assert PieceEncoder(model).encode(pa.array(["aaa"])).to_pylist() == [
        [257, 258, 259]
    ]


def test_rejects_model_with_input_normalization():
    with pytest.raises(ValueError, match="normalization"):
        PieceEncoder(make_unigram_model({"a": -1}, squeeze_spaces=True))


def test_handles_nulls_long_texts_duplicates_column_collisions_and_empty_input(codec):
    path = tokenizer_path(PIECE_MODEL)
    long_text = "A rather long text. " * 300_000
    docs_df = make_df(
        "doc_id int, text string, ids int",
        [(0, None, 7), (1, ""), (2, long_text), (None, "x y"), (None, "x y")],
    )
    encoded_df = encode_pieces(docs_df, path)
    assert collect_sorted(encoded_df, "doc_id", "ids") == [
        (row[0], codec[2].encode(row[1] or "")) for row in collect_sorted(docs_df)
    ]
    assert collect_sorted(decode_pieces(encoded_df, path), "doc_id", "text") == [
        (row[0], row[1] or "") for row in collect_sorted(docs_df)
    ]
    assert decode_pieces(encode_pieces(docs_df.limit(0), path), path).collect() == []
    invalid_ids_df = make_df("ids array<int>", [(None,), ([None, -1, 10**6],)])
    assert collect_sorted(decode_pieces(invalid_ids_df, path), "text") == [
        ("",),
        (" ⁇ " * 3,),
    ]


def test_sample_documents_match_sentencepiece_and_round_trip(
    spark, sample_folder, sample_texts, codec
):
    expected = [
        (doc_id, codec[2].encode(text), text, True)
        for doc_id, text in sorted(sample_texts.items())
    ]
    assert (
        collect_sorted(
            document_pieces(spark, sample_folder),
            "doc_id",
            "ids",
            "decoded",
            "round_trip",
        )
        == expected
    )
