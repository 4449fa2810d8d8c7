"""Test the encoder's word cache on synthetic texts with a growing vocabulary."""

from itertools import product

import pyarrow as pa
import pytest
from tokenizers import AddedToken, Tokenizer

from tracemill.llm.bpe import WORD_CACHE_BYTES, WordEncoder
from tracemill.llm.corpus import resolve_tokenizer_path
from tracemill.llm.queries import PACKING_TOKENIZER, STORAGE_TOKENIZER


def generate_numbered_words(start: int, count: int) -> str:
    return " ".join(f"wörd{number}" for number in range(start, start + count))


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, STORAGE_TOKENIZER])
@pytest.mark.parametrize("memo_bytes", [0, 50_000, WORD_CACHE_BYTES])
def test_cached_new_and_evicted_words_match_reference_tokenizer(name, memo_bytes):
    encoder = WordEncoder(resolve_tokenizer_path(name), memo_bytes)
    reference_tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    for start in range(0, 3000, 300):
        texts = [generate_numbered_words(start, 700), "", generate_numbered_words(0, 5)]
        expected = [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        assert [
            ids.tolist() for ids in encoder.encode(pa.array(texts)).rows()
        ] == expected


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, STORAGE_TOKENIZER])
@pytest.mark.parametrize(
    "added",
    [[], [AddedToken("plain", lstrip=True)]],
    ids=["as_given", "with_an_added_word"],
)
@pytest.mark.parametrize(
    "text",
    [
        "a plain Straße 日本語 ΟΔΟΣ unheardofword",
        "a plain İ becomes two words if lowered",
    ],
)
def test_batch_encoding_assigns_correct_ids_to_each_word(tmp_path, name, added, text):
    reference_tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    path = str(tmp_path / name)
    reference_tokenizer.add_tokens(added)
    reference_tokenizer.save(path)
    texts = [text, *(f" {word}" for word in text.split())]
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert WordEncoder(path).encode(pa.array(texts)).to_lists().to_pylist() == expected


def test_blank_line_before_special_token_encodes_as_single_token():
    encoded = WordEncoder(resolve_tokenizer_path(STORAGE_TOKENIZER)).encode(
        pa.array(["end\n\n<|endoftext|>"])
    )
    assert encoded.values.tolist() == [437, 628, 50256]


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, STORAGE_TOKENIZER])
@pytest.mark.parametrize(
    "added",
    [
        [],
        [AddedToken("st. ives")],
        [AddedToken("[x]", lstrip=True, rstrip=True, normalized=False)],
    ],
    ids=["as_given", "with_two_words", "with_stripping"],
)
def test_texts_with_added_tokens_match_reference_tokenizer(tmp_path, name, added):
    reference_tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    path = str(tmp_path / name)
    reference_tokenizer.add_tokens(added)
    reference_tokenizer.save(path)
    fragments = [
        "",
        "end",
        ".",
        " ",
        "\n",
        "\n\n",
        "<|endoftext|>",
        "st. ives",
        "St. Ives",
        "[x]",
    ]
    texts = ["".join(combination) for combination in product(fragments, repeat=4)]
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert WordEncoder(path).encode(pa.array(texts)).to_lists().to_pylist() == expected


def test_returned_ids_remain_valid_after_cache_grows():
    encoder = WordEncoder(resolve_tokenizer_path(PACKING_TOKENIZER))
    texts = pa.array([generate_numbered_words(0, 100)])
    first_result = encoder.encode(texts)
    expected = first_result.values.tolist()
    encoder.encode(pa.array([generate_numbered_words(100, 20_000)]))
    assert (
        first_result.values.tolist()
        == expected
        == encoder.encode(texts).values.tolist()
    )
