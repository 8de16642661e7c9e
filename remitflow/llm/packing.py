"""Packing tokenized documents into sequences by shortest-pack-first histogram packing (Krell et al., 2021).

The plan is made from the histogram of the pieces' lengths alone. It consists of *patterns*: a list of lengths, and
how many sequences are made up that way. There are at most twice as many patterns as lengths, however large the
corpus. The pieces of each length are then ranked, and a piece's rank tells its pattern, sequence and offset.
"""

import heapq
import json
import os
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from remitflow.llm.blocks import (
    sizes_to_offsets,
    concat_ranges,
    sanitized_text,
    iter_row_blocks,
    iter_text_blocks,
)
from remitflow.llm.learning import deterministic_uniform
from remitflow.llm.word_cache import (
    Encoded,
    WordCache,
    decode_utf8,
    encode_utf8,
    find_word_breaks,
)
from remitflow.operators.partitions import shuffle_partitions
from remitflow.sources.scratch import materialize

_CHUNK_SCHEMA = "start long, length long, doc_tokens long, ids binary"
_SLOT_COLUMNS = (
    "slot_length",
    "first_rank",
    "end_rank",
    "repeats",
    "first_sequence",
    "first_offset",
)
_SHARDS_PER_PARTITION = 8
_WORDS_PER_CALL = 64
# Beside the tokenizer, a task takes dozens of times the bytes of its block and over 100 bytes per cached word.
_BLOCK_BYTES = 1 << 20
_WORD_CACHE_SIZE = 1 << 18


class PackingPattern(NamedTuple):
    """``count`` sequences of ``used`` tokens, each filled with the same runs of (length, repeats)."""

    used: int
    runs: tuple[tuple[int, int], ...]
    count: int


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_file: str, max_length: int, end_id: int
) -> DataFrame:
    """(doc_id, start, length, doc_tokens, ids): each whole text as tokens, then ``end_id``, cut every ``max_length``.

    ``tokenizer_file`` is a JSON file of the ``tokenizers`` library. ``ids`` holds little-endian unsigned 32-bit
    integers. A null or empty text is one piece with only the end id. Null ids and repeated rows are treated like
    any other, and an empty table gives no pieces.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    schema = StructType([docs.schema["doc_id"], *StructType.fromDDL(_CHUNK_SCHEMA)])
    names = schema.names

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _build_encoder(definition)
        for block in iter_row_blocks(batches, _BLOCK_BYTES):
            ids, bounds = encode(block["text"])
            ids = np.insert(ids, bounds[1:], end_id).astype("<u4")
            totals = np.diff(bounds) + 1
            counts = -(-totals // max_length)
            owners = np.repeat(np.arange(len(block)), counts)
            starts = concat_ranges(0, counts) * max_length
            lengths = np.minimum(totals[owners] - starts, max_length)
            buffers = [
                None,
                pa.py_buffer(sizes_to_offsets(4 * lengths).astype(np.int32)),
                pa.py_buffer(ids),
            ]
            packed = pa.Array.from_buffers(pa.binary(), len(lengths), buffers)
            yield pa.record_batch(
                [block["doc_id"].take(owners), starts, lengths, totals[owners], packed],
                names,
            )

    return docs.select("doc_id", sanitized_text()).mapInArrow(pieces, schema)


def plan_patterns(
    histogram: Mapping[int, int], max_length: int
) -> list[PackingPattern]:
    """Place the lengths from the longest down, each into the shortest packs while they have room, else in new ones."""
    packs: list[PackingPattern] = []
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left and packs and packs[0].used + length <= max_length:
            shortest = heapq.heappop(packs)
            taken = min(shortest.count, left)
            *earlier, (last_length, repeats) = shortest.runs
            runs = (
                (*earlier, (length, repeats + 1))
                if last_length == length
                else (*shortest.runs, (length, 1))
            )
            heapq.heappush(packs, PackingPattern(shortest.used + length, runs, taken))
            if taken < shortest.count:
                heapq.heappush(packs, shortest._replace(count=shortest.count - taken))
            left -= taken
        # A new pack is the shortest, and so takes this length until it is full.
        fitting = max_length // length
        for repeats, count in (fitting, left // fitting), (left % fitting, 1):
            if repeats and count:
                heapq.heappush(
                    packs, PackingPattern(length * repeats, ((length, repeats),), count)
                )
    return sorted(packs, reverse=True)


def pack(pieces: DataFrame, max_length: int) -> DataFrame:
    """The pieces (doc_id, start, length, ...) with a ``sequence_id`` and an ``offset``, both gapless from 0.

    Other columns travel along, unless they have one of those two names. Pieces that tie in length are ranked by a
    hash of id and start, which mixes the corpus and does not depend on its partitioning. Repeated pieces and those
    without an id each get a place of their own. A length outside 1 to ``max_length`` is an error.
    """
    stored = materialize(pieces.drop("sequence_id", "offset"), "pieces")
    histogram = dict(
        stored.groupBy(F.when(F.col("length").between(1, max_length), F.col("length")))
        .count()
        .collect()
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces are not 1 to {max_length} tokens long"
        )
    # A pattern has fewer than sqrt(2 * max_length) different lengths, so the slots are bounded like the patterns.
    slots = F.broadcast(
        pieces.sparkSession.createDataFrame(
            _build_slot_table(plan_patterns(histogram, max_length))
        )
    )

    rank = F.col("rank")
    in_slot = (
        (F.col("length") == F.col("slot_length"))
        & (rank >= F.col("first_rank"))
        & (rank < F.col("end_rank"))
    )
    return (
        _rank_within_length(stored, histogram, max_length)
        .join(slots, in_slot)
        .selectExpr(
            "piece.*",
            "first_sequence + (rank - first_rank) DIV repeats AS sequence_id",
            "first_offset + (rank - first_rank) % repeats * length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame, max_length: int, pad_id: int) -> DataFrame:
    """(sequence_id, n_tokens, ids): the ids of each sequence's pieces, in order.

    A sequence is padded to ``max_length``, unless its own length is a power of two.
    """
    in_order = F.sort_array(F.collect_list(F.struct("offset", "ids"))).ids
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), in_order.alias("parts")
    )
    tokens = F.aggregate(
        "parts", F.lit(b""), lambda before, part: F.concat(before, part)
    )
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        max_length
    )
    padded = F.rpad(
        tokens, (4 * padded_length).cast("int"), F.lit(pad_id.to_bytes(4, "little"))
    )
    return sequences.select("sequence_id", "n_tokens", padded.alias("ids"))


def _build_encoder(definition: str) -> Callable[[pa.Array], Encoded]:
    # A task has one core, whereas the library would start a thread for each of the machine's.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_block(texts: list[str]) -> Encoded:
        ids = [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]
        return Encoded(
            np.fromiter(chain.from_iterable(ids), np.int32),
            sizes_to_offsets(np.fromiter(map(len, ids), np.int64)),
        )

    def encode(texts: pa.Array) -> Encoded:
        return Encoded.joined(
            [
                encode_block(texts[block].to_pylist())
                for block in iter_text_blocks(texts)
            ]
        )

    if not _is_plain_byte_level_bpe(tokenizer):
        return encode
    token_bytes = np.array(
        [
            len(tokenizer.id_to_token(token))
            for token in range(tokenizer.get_vocab_size())
        ]
    )

    def encode_words(words: pa.Array) -> Encoded:
        """A call costs more than a word, so words go in strung together, and are told apart by their lengths."""
        data, bounds = encode_utf8(words)
        starts_a_string = ~find_word_breaks(data, bounds)[bounds] | (
            np.arange(len(bounds)) % _WORDS_PER_CALL == 0
        )
        ids = encode(decode_utf8(data, bounds[starts_a_string])).ids
        return Encoded(ids, np.searchsorted(sizes_to_offsets(token_bytes[ids]), bounds))

    return WordCache(encode_words, _WORD_CACHE_SIZE).encode


def _is_plain_byte_level_bpe(tokenizer: Tokenizer) -> bool:
    """Whether this is plain byte-level BPE, for which a text's tokens are those of its words."""
    splitter = tokenizer.pre_tokenizer
    added = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(splitter, ByteLevel)
        and splitter.use_regex
        and not splitter.add_prefix_space
        and all(token.content.isascii() and " " not in token.content for token in added)
        and not any(token.lstrip or token.rstrip for token in added)
    )


def _build_slot_table(patterns: list[PackingPattern]) -> pa.Table:
    """For each run of each pattern, the ranks of the pieces that fill it and the place of the first of them."""
    slots, placed, sequence = [], Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, repeats in pattern.runs:
            first_rank = placed[length]
            placed[length] += repeats * pattern.count
            slots.append(
                (length, first_rank, placed[length], repeats, sequence, offset)
            )
            offset += repeats * length
        sequence += pattern.count
    return pa.table(
        list(np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T), _SLOT_COLUMNS
    )


def _rank_within_length(
    pieces: DataFrame, histogram: Mapping[int, int], max_length: int
) -> DataFrame:
    """(piece, length, rank), with ranks from 0 within each length.

    A frequent length is cut into shards by ranges of the hash. Each shard is numbered by itself, and starts where the
    shards before it end. There are no more shards than lengths plus a few per partition.
    """
    shard_size = 1 + sum(histogram.values()) // (
        _SHARDS_PER_PARTITION * shuffle_partitions(pieces)
    )
    shard_counts = [
        1 + histogram.get(length, 0) // shard_size for length in range(max_length + 1)
    ]
    shards = F.from_json(F.lit(json.dumps(shard_counts)), "array<long>")[
        F.col("length").cast("int")
    ]
    drawn = pieces.select(
        F.struct("*").alias("piece"),
        "length",
        deterministic_uniform("doc_id", "start").alias("draw"),
    )
    drawn = drawn.withColumn("shard", F.floor(F.col("draw") * shards))

    through = F.sum("count").over(Window.partitionBy("length").orderBy("shard"))
    firsts = (
        drawn.groupBy("length", "shard")
        .count()
        .withColumn("before", through - F.col("count"))
    )
    place = F.row_number().over(
        Window.partitionBy("length", "shard").orderBy("draw", F.xxhash64("piece"))
    )
    numbered = drawn.withColumn("place", place).join(
        F.broadcast(firsts), ["length", "shard"]
    )
    return numbered.select(
        "piece", "length", (F.col("before") + F.col("place") - 1).alias("rank")
    )
