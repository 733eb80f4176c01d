import itertools
import json
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, read_sample_rows
from tickloom.llm.queries import EXPORT_TOKENIZER, PACKING_TOKENIZER
from tickloom.llm.tokenizer import BatchTokenizer, get_tokenizer_path

FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u3000",
    *"aZ9.,!'|<>_éÉßİıſΣςЖ×ǅȺ\u0301\u0338日😀\x00",
    *("  ", "'s", "'ll", "word", "Word", "<|endoftext|>", "<|startoftext|>"),
]
parametrize_tokenizers = pytest.mark.parametrize(
    "name", [PACKING_TOKENIZER, EXPORT_TOKENIZER]
)


def assert_same_ids(tokenizer, reference, texts):
    tokens = tokenizer.encode(pa.array(["skipped", *texts], pa.string())[1:])
    actual = [
        tokens.ids[start:stop].tolist()
        for start, stop in itertools.pairwise(tokens.offsets)
    ]
    assert actual == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]


@parametrize_tokenizers
@pytest.mark.parametrize("plain_specials", [False, True])
def test_matches_reference_on_mixed_whitespace_unicode_and_special_tokens(
    name, plain_specials
):
    tokenizer = BatchTokenizer(get_tokenizer_path(name), plain_specials)
    reference = Tokenizer.from_file(get_tokenizer_path(name))
    reference.encode_special_tokens = plain_specials

    @settings(max_examples=300, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join) | st.text(),
            max_size=6,
        )
    )
    def assert_matches_reference(texts):
        assert_same_ids(tokenizer, reference, texts)

    assert_matches_reference()


@parametrize_tokenizers
def test_matches_reference_on_documents_and_all_two_byte_characters(name, sample_dir):
    texts = [row["text"] for row in read_sample_rows(sample_dir, "documents")] + [
        text or "" for text in EDGE_CASE_TEXTS
    ]
    texts += [
        f"{character} a{character}  {character}b\n"
        for character in map(chr, range(0x800))
    ]
    assert_same_ids(
        BatchTokenizer(get_tokenizer_path(name)),
        Tokenizer.from_file(get_tokenizer_path(name)),
        texts,
    )


def test_unrecognized_pre_tokenizer_falls_back_to_whole_text_encoding(tmp_path):
    config = json.loads(
        Path(get_tokenizer_path(EXPORT_TOKENIZER)).read_text(encoding="utf-8")
    )
    config["pre_tokenizer"]["add_prefix_space"] = True
    path = tmp_path / "prefixed.json"
    path.write_text(json.dumps(config), encoding="utf-8")
    assert_same_ids(
        BatchTokenizer(str(path)),
        Tokenizer.from_file(str(path)),
        ["one,two\nthree", ""],
    )
