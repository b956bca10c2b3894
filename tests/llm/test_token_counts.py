import base64
import json
import os
import random
import sys
from pathlib import Path

import pytest
import tiktoken
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from featureloom.llm import queries
from featureloom.llm.pre_tokens import BYTE_LEVEL_PATTERN
from featureloom.llm.token_counts import count_tokens
from tests.builders import read_table
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    add_duplicate_and_null_ids,
)

TEXT_FRAGMENTS = [
    *"  \n\t'sdl0é.<|\x85\xa0\x1c",
    "'re",
    "'LL",
    "word",
    "<|endoftext|>",
    "\N{IDEOGRAPHIC SPACE}",
    "\U00011f04",
]
TEXT_FRAGMENTS += [
    "<s>",
    "\r",
    "\x0b",
    "Σ",
    "\N{LOWER ONE EIGHTH BLOCK}",
    "\N{COMBINING ACUTE ACCENT}",
]
TOKENIZER_FILES = [
    queries.TOKENIZER_FILE,
    "byte_bpe_multi_50k.tiktoken",
    "word_bpe_49k.json",
    "piece_bpe_32k.model",
]


@pytest.fixture(scope="module")
def tokenizer_path():
    return str(Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE))


def load_encoder(path):
    if path.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode
    if path.endswith(".tiktoken"):
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        return tiktoken.Encoding(
            "test", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={}
        ).encode
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False)


def reference_token_counts(documents, tokenizer_path):
    encode = load_encoder(tokenizer_path)
    for doc_id, text in documents:
        yield {
            "doc_id": doc_id,
            "n_bytes": len((text or "").encode()),
            "n_tokens": len(encode(text or "")),
        }


@pytest.mark.parametrize("file", TOKENIZER_FILES)
def test_counts_match_reference_tokenizer_on_edge_cases(spark, file):
    tokenizer_path = str(Path(os.environ["TOKENIZER_DIR"], file))
    rng = random.Random(1)
    characters = [
        chr(code_point)
        for code_point in range(0, sys.maxunicode // 8, 23)
        if not 0xD800 <= code_point <= 0xDFFF
    ]
    texts = [
        " ".join(generate_words(rng, 20_000)),
        "x" * 20_000,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    texts += [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(12))) for _ in range(1500)
    ]
    texts += [
        f"the{character}'s 1{character}'t .{character}  {character}"
        for character in characters
    ]
    actual_df = count_tokens(
        add_duplicate_and_null_ids(make_documents_df(spark, texts)),
        tokenizer_path,
        broadcast_bytes=5000,
    )
    assert_same_rows(
        actual_df, list(reference_token_counts(enumerate(texts), tokenizer_path))
    )


def test_empty_input_returns_no_counts(spark, tokenizer_path):
    assert count_tokens(make_documents_df(spark, []), tokenizer_path).isEmpty()


def test_rejects_unsupported_pre_tokenizer_and_file_extension(
    spark, tokenizer_path, tmp_path
):
    tokenizer_config = json.loads(Path(tokenizer_path).read_bytes())
    tokenizer_config["pre_tokenizer"]["use_regex"] = False
    (tmp_path / "uncut.json").write_text(json.dumps(tokenizer_config))
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(make_documents_df(spark, []), str(tmp_path / "uncut.json"))
    with pytest.raises(ValueError, match="does not end in"):
        count_tokens(make_documents_df(spark, []), str(tmp_path / "vocabulary.txt"))


def test_counts_match_reference_tokenizer_on_full_table(
    spark, small_data, tokenizer_path
):
    documents = [
        (row["doc_id"], row["text"]) for row in read_table(small_data, "documents")
    ]
    expected = [
        row | {"over_limit": row["n_tokens"] > 1024}
        for row in reference_token_counts(documents, tokenizer_path)
    ]
    assert_same_rows(queries.token_counts(spark, small_data), expected)
