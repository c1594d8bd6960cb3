"""Test that token IDs are packed losslessly and match the tokenizer's output on full texts."""

import io
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallystar.llm.arrays import RaggedArray
from tallystar.llm.files import read_manifest
from tallystar.llm.jobs import TOKENIZER_FILE, token_ids
from tallystar.llm.pfor import pack_blocks, unpack_blocks
from tallystar.llm.tables import read_corpus_table
from tallystar.llm.token_files import (
    TokenFile,
    read_tokens,
    write_token_file,
    write_tokens,
)
from tallystar.llm.tokenizing import make_text_encoder
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_words
from tests.tables import create_dataframe, values


@pytest.mark.parametrize("percentile", [0, 50, 90, 100])
@pytest.mark.parametrize("bits", [0, 1, 8, 9, 17, 32])
def test_blocks_round_trip(bits, percentile):
    rng = np.random.default_rng(bits)
    numbers = rng.integers(2**bits, size=1000, dtype=np.uint32)
    numbers[rng.integers(500, size=20)] = 2**32 - 1
    assert np.array_equal(
        unpack_blocks(pack_blocks(numbers, percentile))[:1000], numbers
    )


def test_outlier_is_stored_as_pfor_exception_without_increasing_bit_width():
    numbers = (70_000 + np.arange(128) % 8).astype(np.uint32)
    numbers[5] = 4_000_000_000
    header_bytes = 6
    bit_plane_bytes = 3 * 16
    exception_bytes = 5
    assert pack_blocks(numbers).lengths.tolist() == [
        header_bytes + bit_plane_bytes + exception_bytes
    ]


def test_reads_arbitrary_ranges_and_rejects_truncated_file():
    tokens = np.arange(1000, dtype=np.uint32) ** 2
    stream = io.BytesIO()
    parts = [([7, 8], tokens[:100], [1, 99]), ([9], tokens[100:], [900])]
    batches = [(np.array(ids), RaggedArray.from_lengths(*rest)) for ids, *rest in parts]
    assert write_token_file(stream, batches) == (3, 1000)
    file = TokenFile(stream)
    assert (file.doc_ids.tolist(), file.offsets.tolist()) == (
        [7, 8, 9],
        [0, 1, 100, 1000],
    )
    for start, end in [(0, 1), (127, 129), (128, 256), (999, 1000), (0, 1000)]:
        assert np.array_equal(file.tokens(start, end), tokens[start:end])
    with pytest.raises(ValueError, match="not a complete token file"):
        TokenFile(io.BytesIO(stream.getvalue()[:-1]))


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_word_cache_does_not_change_token_ids(tokenizer_dir, name):
    pieces = [*"aJßÿµÀ.,!'<=|7 \n\x0b\x1c\x85 ̸́̌İΣ語😀", "'s", "The", " cat"]
    pieces += ["<|endoftext|>", "<|ENDOFTEXT|>"]
    rng = random.Random(0)
    tokenizer_json = (tokenizer_dir / name).read_text()
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encode = make_text_encoder(tokenizer_json, capacity=50)
    for _ in range(4000):
        text = "".join(rng.choices(pieces, k=rng.randrange(8)))
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encode(text.encode()), "<u4").tolist() == expected, text


def test_reads_documents_in_order_from_files_in_manifest(
    spark, tokenizer_dir, tmp_path
):
    long_text = " ".join(generate_words(1, 90_000, 50))
    rows = [*enumerate([*EDGE_CASE_TEXTS, long_text]), (-4, "b"), (-4, "a"), (-4, "a")]
    docs = create_dataframe(spark, "doc_id long, text string", [*rows, (None, "no id")])
    tokenizer_path = str(tokenizer_dir / TOKENIZER_FILE)
    output_dir = tmp_path / "token files"
    (output_dir / "manifest").mkdir(parents=True)
    with pytest.raises(FileNotFoundError):
        read_tokens(spark, str(output_dir))
    write_tokens(docs, str(output_dir), tokenizer_path, end_id=9, shards=3)
    assert len(list(output_dir.glob("*.pfor"))) == 3
    (output_dir / "part-00000-failed-attempt.pfor").write_bytes(b"made up for the test")

    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = []
    start = 0
    for doc_id, text in sorted(rows):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 9]
        expected.append((doc_id, start, len(ids), np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert sorted(values(read_tokens(spark, str(output_dir)))) == expected
    with pytest.raises(FileExistsError):
        write_tokens(docs, str(output_dir), tokenizer_path, end_id=9)


def test_skewed_doc_id_is_split_across_shards_in_order(spark, tokenizer_dir, tmp_path):
    texts = [" ".join(generate_words(seed, 30)) for seed in range(200)]
    docs = create_dataframe(
        spark, "doc_id long, text string", [(7, text) for text in texts]
    )
    tokenizer_path = str(tokenizer_dir / TOKENIZER_FILE)
    write_tokens(docs, str(tmp_path), tokenizer_path, end_id=9, shards=4)

    shard_sizes = [
        row.n_documents for row in read_manifest(spark, str(tmp_path)).collect()
    ]
    assert len(shard_sizes) == 4 and max(shard_sizes) < len(texts) / 3
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        sorted(texts), add_special_tokens=False
    )
    stored_ids = [
        row.ids for row in read_tokens(spark, str(tmp_path)).orderBy("start").collect()
    ]
    assert stored_ids == [
        np.array([*encoding.ids, 9], "<u4").tobytes() for encoding in encodings
    ]


def test_token_ids_job_matches_tokenizer_on_sample(spark, sample_dir, tokenizer_dir):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / TOKENIZER_FILE))
    expected = {}
    for doc_id, text in values(
        read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text"
    ):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        expected[doc_id] = zlib.crc32(np.array(ids, "<u4"))
    assert dict(values(token_ids(spark, sample_dir), "doc_id", "ids_crc32")) == expected
