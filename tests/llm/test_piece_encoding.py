import random

import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from rxlattice.llm.piece_encoding import decode_pieces, encode_pieces
from tests.llm.corpus import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, prose
from tests.support import collect_sorted_rows

FRAGMENTS = [
    *"  \t\n\0ae7▁éﬁ①Ａ㈱¨😀𝔘 ̣́​　�",
    *["ｶﾞ", "각", "<s>", "<0x41>", "the", "    "],
]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(0)
    random_texts = (
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(1500)
    )
    return [*EDGE_CASE_TEXTS, prose(0, 30_000), *random_texts]


def with_character_map(model, remove_extra_whitespaces):
    """Add SentencePiece's precompiled NFKC rules to the model, keeping its vocabulary."""
    normalizer = SentencePieceNormalizer(
        rule_name="nmt_nfkc",
        add_dummy_prefix=True,
        escape_whitespaces=True,
        remove_extra_whitespaces=remove_extra_whitespaces,
    )
    return model + normalizer.serialized_model_proto()


@pytest.mark.parametrize("rules", ["none", "nfkc", "nfkc and single spaces"])
def test_ids_offsets_and_decoding_match_sentencepiece(frame, piece_model, texts, rules):
    model = (
        piece_model
        if rules == "none"
        else with_character_map(piece_model, rules != "nfkc")
    )
    processor = SentencePieceProcessor(model_proto=model)
    encoded_df = encode_pieces(frame(DOCUMENTS_SCHEMA, list(enumerate(texts))), model)
    results = decode_pieces(encoded_df, model).collect()
    assert len(results) == len(texts)
    for row in results:
        text_bytes = (row.text or "").encode()
        assert row.ids == processor.encode(text_bytes.decode()), row.text
        assert row.decoded == (processor.decode(row.ids) or "")
        if len(text_bytes) < 1000:
            char_offsets = [len(text_bytes[:offset].decode()) for offset in row.offsets]
            expected = processor.encode_as_offset_mapping(text_bytes.decode())[
                "offsets"
            ]
            assert list(zip(char_offsets, char_offsets[1:])) == expected, row.text


def test_offsets_refer_to_original_bytes(frame, piece_model):
    text = " Ｔｈｅ   ﬁrst "
    model = with_character_map(piece_model, True)
    [row] = encode_pieces(frame(DOCUMENTS_SCHEMA, [(1, text)]), model).collect()
    spans = [
        text.encode()[start:end].decode()
        for start, end in zip(row.offsets, row.offsets[1:])
    ]
    assert spans == ["Ｔｈｅ", "   ﬁrst"]


def test_null_ids_decode_to_empty_string(frame, piece_model):
    encoded_df = frame("ids ARRAY<INT>", [(None,), ([None],)])
    assert collect_sorted_rows(decode_pieces(encoded_df, piece_model), "decoded") == [
        ("",),
        ("",),
    ]


def test_rejects_model_with_whitespace_as_suffix(frame, piece_model):
    whitespace_as_suffix = b"\x12\x03\xc0\x01\x01"
    with pytest.raises(ValueError, match="supported"):
        encode_pieces(frame(DOCUMENTS_SCHEMA, []), piece_model + whitespace_as_suffix)
