"""Byte-level BPE using a table of distinct words, so that each word is encoded only once.

Spark pre-tokenizes the texts into words. Shuffling every occurrence would move several times the
corpus size and cause skew on common words. Instead, documents are grouped into dictionary-encoded
blocks, each storing its distinct words and the index of every occurrence. The dictionaries are
hash-partitioned into buckets by word. Each bucket builds its part of the table and returns token
ids, which are joined back to the stored blocks without shuffling them and reassembled by index.
"""

from base64 import b64encode
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    get,
    inline,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stationload.functions.literals import constant
from stationload.llm.tasks import words as in_tasks
from stationload.llm.vocabulary import Vocabulary
from stationload.operators.joins import get_shuffle_partitions
from stationload.operators.lineage import stage_bucketed
from stationload.session import changed_settings

# Tasks buffer their own blocks, so larger Arrow batches would only hold the same words twice.
_SMALL_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def split_words(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Pre-tokenize a text into words that concatenate back to it. Null yields an empty array."""
    return regexp_extract_all(
        coalesce(text, lit("")), lit(vocabulary.word_pattern()), 0
    )


def encode_texts(
    docs: DataFrame, vocabulary: Vocabulary, block_words: int = 1 << 22
) -> DataFrame:
    """Tokenize each row's full `text` and return `doc_id`, the token `ids` and `id_bytes`.

    `id_bytes` holds the ids as little-endian 32-bit integers, ready for a token file. No special
    tokens are inserted, but one already in the text, such as `<|endoftext|>`, maps to its own id.
    Null and empty texts yield no ids, duplicate rows and rows with a null `doc_id` are preserved,
    and empty input yields no rows.

    A task holds `block_words` words plus one document, or the distinct words of one bucket. The
    bucket count equals the number of shuffle partitions. Neither setting affects the result.
    """
    id_type = dict(docs.dtypes)["doc_id"]
    n_buckets = get_shuffle_partitions(docs.sparkSession)
    block_schema = StructType.fromDDL(f"""
        doc_ids array<{id_type}>, n_words binary, places binary, buckets binary,
        lists array<struct<bucket int, words binary>>""")
    sizes = {"block_words": block_words, "n_buckets": n_buckets}
    build_blocks = partial(
        in_tasks.cut_into_blocks, schema=to_arrow_schema(block_schema), **sizes
    )
    words = split_words("text", vocabulary).alias("words")
    blocks = docs.select("doc_id", words).mapInArrow(build_blocks, block_schema)
    blocks = blocks.withColumn("block", monotonically_increasing_id())
    # Stage the blocks so that their contents and ids stay stable after executor loss.
    with changed_settings(docs.sparkSession, _SMALL_BATCHES):
        blocks = stage_bucketed(blocks, "block", n_buckets)

    word_lists = blocks.select("block", inline("lists")).repartitionById(
        n_buckets, col("bucket")
    )
    encoded = word_lists.sortWithinPartitions("bucket").mapInArrow(
        partial(in_tasks.encode_lists, definition=vocabulary.definition),
        "block bigint, bucket int, lengths binary, ids binary",
    )
    tokens_by_bucket = sort_array(collect_list(struct("bucket", "lengths", "ids")))
    block_tokens = encoded.groupBy("block").agg(tokens_by_bucket.alias("answers"))
    joined = blocks.drop("lists").join(block_tokens.hint("merge"), "block", "left")
    output_schema = f"doc_id {id_type}, ids array<int>, id_bytes binary"
    return joined.mapInArrow(in_tasks.assemble, output_schema)


def decode_ids(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to text, including added tokens.

    The id-to-piece lookup table, bounded by the vocabulary size, is sent to every task and indexed
    one document at a time. This avoids exploding tokens into rows, shuffling, and buffering rows
    for a Python worker. Null and unknown ids are skipped, a null array yields an empty string, and
    invalid UTF-8 bytes are replaced with U+FFFD.
    """
    id_to_piece = vocabulary.pieces()
    b64_pieces = [
        b64encode(id_to_piece.get(i, b"")).decode() for i in range(max(id_to_piece) + 1)
    ]
    # A piece may end mid-character, so UTF-8 is validated only after concatenation.
    lookup_table = constant(b64_pieces, "array<binary>").cast("array<string>")
    pieces = transform(ids, lambda token_id: get(lookup_table, token_id))
    return coalesce(make_valid_utf8(array_join(pieces, "")), lit(""))
