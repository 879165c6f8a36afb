"""Packs documents into training sequences using shortest-pack-first histogram packing.

The plan is built from a length histogram with at most ``capacity`` bins, regardless of corpus size.
Each piece is assigned a slot by its rank among pieces of its length (based on Krell et al., 2021).
"""

from collections.abc import Iterator, Mapping
from functools import lru_cache
from heapq import heappop, heappush
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stockmart.llm.tasks import (
    LowFootprintStaging,
    map_partitions,
    shuffle_partitions,
    sql_type,
    utf8,
)
from stockmart.llm.vocabulary import broadcast_vocabulary
from stockmart.llm.word_mapper import WordMapper
from stockmart.operators.running import add_running_totals
from stockmart.sources.shared import checkpoint

SEQUENCE_TOKENS = 1024
ID_BYTES = 4


def split_into_pieces(
    docs: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
    vocabulary_path: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenise each row, append ``eos_id`` and split into pieces of at most ``capacity`` tokens.

    Each piece has ``doc_id``, ``start``, ``length``, ``ids`` (little-endian 32-bit integers) and
    ``doc_tokens`` (the document's token count). Null or empty text yields only the EOS token, and
    long text is never truncated. Null ids and duplicate rows are kept; other columns are ignored.
    """
    vocabulary = broadcast_vocabulary(docs.sparkSession, vocabulary_path)

    def split_partition(rows):
        for doc_id, _, tokens in _build_encoder(vocabulary.value)(rows):
            ids = tokens.astype("<u4").tobytes() + eos_id.to_bytes(ID_BYTES, "little")
            doc_tokens = len(ids) // ID_BYTES
            for start in range(0, doc_tokens, capacity):
                piece = ids[start * ID_BYTES : (start + capacity) * ID_BYTES]
                yield doc_id, start, len(piece) // ID_BYTES, piece, doc_tokens

    columns = "start bigint, length bigint, ids binary, doc_tokens bigint"
    schema = f"doc_id {sql_type(docs, id_column)}, {columns}"
    return map_partitions(
        docs.select(id_column, utf8(text_column)), split_partition, schema
    )


@lru_cache(maxsize=1)
def _build_encoder(definition: str) -> WordMapper:
    tokenizer = Tokenizer.from_str(definition)
    tokenize = tokenizer.model.tokenize
    added_tokens = tokenizer.get_added_tokens_decoder()
    special_tokens = {
        token.content: token_id for token_id, token in added_tokens.items()
    }
    return WordMapper(
        lambda word: [token.id for token in tokenize(word)], special_tokens
    )


class Placement(NamedTuple):
    """Maps a rank range of equal-length pieces to consecutive sequences with the same pattern."""

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def plan_packs(histogram: Mapping[int, int], capacity: int) -> Iterator[Placement]:
    """Assign pieces, in descending order of length, to the shortest packs that can fit them.

    Packs with the same pattern of lengths share one heap entry: (tokens used, first sequence, pack
    count). Pieces that fit no existing pack go into new packs, as many per pack as fit. Each length
    adds at most two patterns, so the size of the plan depends only on ``capacity``.
    """
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"pieces must hold from 1 to {capacity} tokens")
    patterns, next_id = [], 0
    for length, count in sorted(histogram.items(), reverse=True):
        placed = 0
        while placed < count:
            remaining = count - placed
            if patterns and patterns[0][0] + length <= capacity:
                used_tokens, first_id, available = heappop(patterns)
                n_packs, per_pack = min(available, remaining), 1
                if n_packs < available:
                    heappush(
                        patterns, (used_tokens, first_id + n_packs, available - n_packs)
                    )
            else:
                per_pack = min(capacity // length, remaining)
                used_tokens = 0
                first_id = next_id
                n_packs = remaining // per_pack
                next_id += n_packs
            yield Placement(
                length, placed, n_packs * per_pack, first_id, per_pack, used_tokens
            )
            heappush(patterns, (used_tokens + per_pack * length, first_id, n_packs))
            placed += n_packs * per_pack


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add each piece's zero-based ``sequence_id`` and its ``offset`` within that sequence.

    Requires ``doc_id``, ``start`` and ``length``. Other columns pass through, except that existing
    ``sequence_id`` and ``offset`` columns are overwritten. Duplicate pieces each get their own
    slot, and empty input produces no sequences.
    """
    spark = pieces.sparkSession
    with LowFootprintStaging(spark) as staging:
        staged = staging.stage(pieces).select("length", F.struct("*").alias("piece"))
        histogram = dict(staged.groupBy("length").count().collect())
        schema = pa.schema([(name, pa.int64()) for name in Placement._fields])
        placements = [
            placement._asdict() for placement in plan_packs(histogram, capacity)
        ]
        plan = spark.createDataFrame(pa.Table.from_pylist(placements, schema))

        # Most pieces are full length, so rank within hash buckets of each length to avoid skew.
        order_by = ["piece.doc_id", "piece.start"]
        bucket = F.pmod(F.xxhash64(*order_by), F.lit(8 * shuffle_partitions(spark)))
        ranked = add_running_totals(
            staged, ["length"], order_by, {"rank": F.lit(1)}, chunk=bucket
        )
        return checkpoint(
            ranked.join(F.broadcast(plan), "length")
            .withColumn("slot", F.col("rank_before") - F.col("first_rank"))
            .filter("slot >= 0 AND slot < pieces")
            .select(
                F.col("piece")
                .withField(
                    "sequence_id", F.expr("first_sequence + slot DIV per_sequence")
                )
                .withField(
                    "offset", F.expr("first_offset + slot % per_sequence * length")
                )
                .alias("piece")
            )
            .select("piece.*")
        )


def assemble_sequences(
    packed: DataFrame, capacity: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with its token ``ids`` and piece ``lengths`` for masking.

    Each sequence is padded to ``capacity`` unless its length is already a power of two.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "length", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        parts.alias("parts"), F.sum("length").alias("n")
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part))
    padded = F.rpad(
        ids, capacity * ID_BYTES, F.lit(pad_id.to_bytes(ID_BYTES, "little"))
    )
    return sequences.select(
        "sequence_id",
        F.when(F.bit_count("n") == 1, ids).otherwise(padded).alias("ids"),
        F.col("parts.length").alias("lengths"),
    )
