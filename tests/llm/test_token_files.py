import random
import zlib
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

from kerbline.llm import jobs, tokenizing, word_memory
from kerbline.llm.range_coder import MAX_VOCABULARY, decode_ids, encode_ids
from kerbline.llm.token_files import (
    decode_block,
    encode_block,
    read_token_files,
    shard_name,
    write_token_files,
)
from kerbline.llm.tokenizing import TextEncoder, resolve_tokenizer_path
from tests.builders import read_stored_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    random_text,
    assert_same_rows,
)


def encode_with_reference_tokenizer(path, texts):
    encodings = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    return [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_word_encoding_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_BYTES", 50_000)
    rng = random.Random(1)
    encoder = TextEncoder(resolve_tokenizer_path(name))
    fragments = [
        *"     \n\t\r  　\x85\x1c\x00.'1Σİé́市𝄞",
        "the",
        "'s",
        "The",
        ",",
        "\n",
        "a.\nb",
        "<|endoftext|>",
    ]
    assert encoder.divider is not None
    for extra_fragments in ([], ["~"], []):
        texts = [
            "".join(rng.choices(fragments + extra_fragments, k=rng.randrange(40)))
            for _ in range(700)
        ]
        assert encode_texts(encoder, texts) == encode_with_reference_tokenizer(
            resolve_tokenizer_path(name), texts
        )
        assert 0 < encoder.remembered_bytes <= 50_000


def test_plain_words_are_tokenized_about_once_without_separator(monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_BYTES", 400_000)
    path = resolve_tokenizer_path("word_bpe_49k.json")
    tokenizer_inputs = []
    encoder = TextEncoder(path)
    text = "".join(f" É{''.join(letters)}" for letters in product("abcdefgh", repeat=4))
    original_tokenize = encoder._ids
    monkeypatch.setattr(
        encoder,
        "_ids",
        lambda texts: tokenizer_inputs.extend(texts) or original_tokenize(texts),
    )
    for _ in range(5):
        assert encode_texts(encoder, [text]) == encode_with_reference_tokenizer(
            path, [text]
        )
    assert sum(map(len, tokenizer_inputs)) < 1.25 * len(text)


def test_word_cache_handles_hash_collisions(monkeypatch):
    monkeypatch.setattr(
        word_memory, "_hashes", lambda words: np.zeros(len(words), np.int64)
    )
    path = resolve_tokenizer_path("word_bpe_49k.json")
    encoder = TextEncoder(path)
    for texts in (["one two İki three", ""], ["three İki two one four"], [""]):
        assert encode_texts(encoder, texts) == encode_with_reference_tokenizer(
            path, texts
        )


def test_falls_back_to_full_text_encoding_when_splitting_on_spaces_is_unsafe(tmp_path):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    path = str(tmp_path / "marked.json")
    tokenizer.normalizer = normalizers.Prepend("#")
    tokenizer.save(path)
    assert encode_texts(
        TextEncoder(path), ["a b c", ""]
    ) == encode_with_reference_tokenizer(path, ["a b c", ""])


def test_trailing_spaces_are_not_split(tmp_path):
    tokenizer = Tokenizer(models.BPE({"a": 0, "Ġ": 1, "ĠĠ": 2}, [("Ġ", "Ġ")]))
    path = str(tmp_path / "spaces.json")
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.save(path)
    assert TextEncoder(path).divider is not None
    assert encode_texts(TextEncoder(path), ["a  ", "a"]) == [[0, 2], [0]]


@pytest.mark.parametrize("n_ids", [1, 2, 511, 513, 40_000])
@pytest.mark.parametrize("vocabulary", [1, 3, 49_408, MAX_VOCABULARY])
def test_range_coder_round_trip(n_ids, vocabulary):
    ids = vocabulary - 1 - np.random.default_rng(n_ids).zipf(1.2, n_ids) % vocabulary
    assert np.array_equal(
        decode_ids(encode_ids(ids, vocabulary), n_ids, vocabulary), ids
    )


def test_higher_order_contexts_improve_compression():
    rng, size = np.random.default_rng(1), 200_000

    def bits_per_id(ids):
        return 8 * len(encode_ids(np.array(ids), 1000)) / size

    # All three sequences use 16 ids about equally often: random (order 0), cyclic (order 1), and a recurrence (order 2).
    order2_ids = [0, 1]
    while len(order2_ids) < size:
        order2_ids.append((2 * order2_ids[-1] - order2_ids[-2] + 1) % 16)
    assert 4 < bits_per_id(rng.integers(0, 16, size)) < 4.3
    assert bits_per_id(np.arange(size) % 16) < 0.3 and bits_per_id(order2_ids) < 0.3


def test_checksum_detects_truncated_or_corrupted_block():
    block = encode_block(
        [(5, np.array([3, 4, 1], "<u4")), (None, np.array([1], "<u4"))]
    )
    assert decode_block(block)[1].tolist() == [3, 4, 1, 1]
    for offset in range(len(block)):
        for corrupted_block in (
            block[:offset],
            block[:offset] + bytes([block[offset] ^ 4]) + block[offset + 1 :],
        ):
            with pytest.raises(ValueError, match="checksum"):
                decode_block(corrupted_block)


def test_edge_case_rows_round_trip_in_order_across_shards_and_blocks(
    spark, setting, tmp_path
):
    setting("spark.sql.shuffle.partitions", 3)
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(2)
    path = resolve_tokenizer_path("word_bpe_49k.json")
    output_dir = tmp_path / "ids é%"
    rows = make_edge_case_rows(
        [random_text(rng, 30_000), *(random_text(rng, 40) for _ in range(60))]
    )
    index = write_token_files(
        documents(spark, rows[::-1]), str(output_dir), path, end_id=1, block_ids=1000
    ).collect()
    assert len(index) > len({block.shard for block in index}) == 3

    actual = sorted(
        read_token_files(spark, str(output_dir)).collect(), key=lambda row: row.start
    )
    expected = [
        (doc_id, [*ids, 1])
        for (doc_id, _), ids in zip(
            rows, encode_with_reference_tokenizer(path, [text for _, text in rows])
        )
    ]
    assert_same_rows(
        [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in actual],
        expected,
    )
    assert [row.doc_id for row in actual] == [
        *sorted(doc_id for doc_id, _ in rows[:-2]),
        None,
        None,
    ]
    assert [row.start for row in actual] == list(
        accumulate((row.n_tokens for row in actual[:-1]), initial=0)
    )

    shard = output_dir / shard_name(1)
    shard.write_bytes(shard.read_bytes()[:-1])
    with pytest.raises(PythonException, match="shard-000001.ids at byte"):
        read_token_files(spark, str(output_dir)).collect()
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, rows), str(output_dir), path, end_id=1)


def test_sample_report_matches_reference_tokenizer(spark, small_data_dir):
    rows = sorted(
        (row["doc_id"], row["text"])
        for row in read_stored_rows(small_data_dir, "documents")
    )
    tokenized_docs = [
        [*ids, 1]
        for ids in encode_with_reference_tokenizer(
            resolve_tokenizer_path("word_bpe_49k.json"), [text for _, text in rows]
        )
    ]
    checksums = (zlib.crc32(np.array(ids, "<u4")) for ids in tokenized_docs)
    expected = zip(
        (doc_id for doc_id, _ in rows),
        accumulate(map(len, tokenized_docs), initial=0),
        map(len, tokenized_docs),
        checksums,
    )
    assert_same_rows(
        jobs.token_file_contents(spark, small_data_dir).collect(), expected
    )
