import os
import random
import string
import struct
import unicodedata
from hashlib import sha256

import pytest
from pyspark.sql.functions import lit

from tests.comparison import physical_plan
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text, sorted_rows
from tickvol.errors import JobError
from tickvol.frames import create_local_df
from tickvol.llm import bpe, queries
from tickvol.llm.vocabulary import read_vocabulary


def make_edge_case_texts() -> list[str | None]:
    rng = random.Random(5)
    chars = map(chr, [*range(0x3100), *range(0x3100, 0x20000, 37)])
    assigned_chars = [
        char for char in chars if unicodedata.category(char) not in ("Cn", "Cs")
    ]
    return [
        *EDGE_CASE_TEXTS,
        "It's we'll 'S  two   spaces\n\n\ttabs \r\n 12345678 3.14 <|endoftext|> ...!!!  ",
        *("a" * 300_001, "=" * 333, " " * 5000 + "x", "ab" * 700, "0" * 49, "語" * 400),
        "".join(rng.choices(string.ascii_lowercase, k=20_000)),
        "".join(rng.choices("aeinst", k=2000)),
        *("".join(rng.choices("aa'sl 1\n.é", k=length)) for length in range(120)),
        " ".join(f"a{char}'s {char}1" for char in assigned_chars),
        random_text(rng, 50_000),
    ]


def test_encode_matches_tiktoken_and_round_trips(spark, vocabulary, tokenizer):
    texts = make_edge_case_texts()
    encoded = bpe.encode(
        documents(spark, enumerate(texts)), vocabulary, block_bytes=30_000
    )
    actual = sorted(encoded.withColumn("back", bpe.decode("ids", vocabulary)).collect())
    for text, row in zip(texts, actual, strict=True):
        assert row.ids == tokenizer.encode_ordinary(text or "")
        assert row.back == (text or "").encode()


@pytest.mark.parametrize("name", ["byte_bpe_50k", "byte_bpe_multi_50k"])
def test_each_vocabulary_token_encodes_to_its_own_id(spark, name):
    vocabulary = read_vocabulary(f"{os.environ['TOKENIZER_DIR']}/{name}.tiktoken")
    pieces = create_local_df(
        spark, [[list(map(list, vocabulary.pieces))]], "words array<array<int>>"
    )
    (ids,) = pieces.select(bpe.encode_words("words", vocabulary)).first()
    assert ids == [[rank] for rank in range(len(vocabulary.pieces))]


def test_encode_preserves_extra_columns_null_ids_and_duplicates(
    spark, vocabulary, tokenizer
):
    rows = [(None, "a b"), (1, "c"), (1, "c")]
    encoded = bpe.encode(
        corpus.with_conflicting_columns(documents(spark, rows), "ids", "words"),
        vocabulary,
    )
    expected = [(doc_id, tokenizer.encode_ordinary(text)) for doc_id, text in rows]
    assert sorted_rows(encoded.select("doc_id", "ids").collect()) == sorted_rows(
        expected
    )
    corpus.assert_conflicting_columns_preserved(encoded)
    assert bpe.encode(documents(spark, []), vocabulary).isEmpty()


def test_invalid_utf8_is_replaced_and_unknown_ids_decode_to_null(spark, vocabulary):
    invalid_df = spark.range(1).select(lit(b"a\xff").cast("string").alias("text"))
    partial_char_ids = [vocabulary.ranks[b"\xc3"]]
    ids_df = create_local_df(
        spark, [[partial_char_ids], [[10**6]], [[-1]], [None]], "ids array<int>"
    )
    decoded = (
        bpe.encode(invalid_df, vocabulary)
        .union(ids_df)
        .select(bpe.decode("ids", vocabulary))
    )
    assert [data for (data,) in decoded.collect()] == [
        "a\ufffd".encode(),
        b"\xc3",
        *[None] * 3,
    ]


@pytest.mark.parametrize("content", ["YQ== 0\n", "YQ== 1\n"])
def test_rejects_incomplete_vocabulary(tmp_path, content):
    (tmp_path / "ranks").write_text(content)
    with pytest.raises(JobError):
        read_vocabulary(str(tmp_path / "ranks"))


def test_token_digests_match_tiktoken_on_sample_data(spark, sample_dir, tokenizer):
    expected = []
    for doc in queries.load(spark, sample_dir, "documents").orderBy("doc_id").collect():
        ids = tokenizer.encode_ordinary(doc.text)
        hash_inputs = struct.pack(f"<{len(ids)}I", *ids), doc.text.encode()
        expected.append(
            (doc.doc_id, len(ids), *(sha256(data).hexdigest() for data in hash_inputs))
        )
    assert sorted(queries.token_digests(spark, sample_dir).collect()) == expected


def test_truncated_plan_strings_omit_vocabulary(spark, vocabulary):
    encoded = bpe.encode(spark.range(1).selectExpr("'some words' AS text"), vocabulary)
    decoded = encoded.select(bpe.decode("ids", vocabulary).alias("decoded"))
    with bpe.truncate_plan_strings(spark):
        assert len(physical_plan(decoded)) < 10_000
        assert decoded.collect() == [(b"some words",)]
