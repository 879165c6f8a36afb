"""Token counting for byte-level BPE vocabularies, without materializing token ids."""

import json
from collections.abc import Mapping
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise

from pyspark.sql import DataFrame

from stockmart.llm.tasks import map_partitions, sql_type, utf8
from stockmart.llm.vocabulary import broadcast_vocabulary
from stockmart.llm.word_mapper import WordMapper


def count_tokens(
    docs: DataFrame,
    vocabulary_path: str | None = None,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row, in one pass with no shuffle.

    Texts are never truncated, and null or empty texts have zero bytes and tokens. Each special
    token counts as one token. Null ids and duplicate rows are preserved, other columns are
    ignored, and empty input returns no rows.
    """
    vocabulary = broadcast_vocabulary(docs.sparkSession, vocabulary_path)

    def count_partition(rows):
        for doc_id, data, tokens_per_word in _build_counter(vocabulary.value)(rows):
            yield doc_id, len(data), int(tokens_per_word.sum())

    schema = f"doc_id {sql_type(docs, id_column)}, n_bytes bigint, n_tokens bigint"
    return map_partitions(docs.select(id_column, utf8(text)), count_partition, schema)


@lru_cache(maxsize=1)
def _build_counter(definition: str) -> WordMapper:
    config = json.loads(definition)
    ranks = {
        tuple(merge.split(" ") if isinstance(merge, str) else merge): rank
        for rank, merge in enumerate(config["model"]["merges"])
    }
    special_counts = {token["content"]: 1 for token in config["added_tokens"]}
    return WordMapper(
        lambda word: [len(word) - count_merges(word, ranks)], special_counts
    )


def count_merges(word: str, ranks: Mapping[tuple[str, str], int]) -> int:
    """Count the BPE merges applied to a word, in O(n log n) time.

    Symbols are stored in a doubly linked list, and a min-heap yields the lowest-ranked adjacent
    pair, leftmost first. The heap uses lazy deletion: stale entries are skipped when popped.
    """
    symbols = [*word, None]
    next_index = list(range(1, len(symbols) + 1))
    prev_index = list(range(-1, len(word)))
    heap = [
        (ranks[pair], left) for left, pair in enumerate(pairwise(word)) if pair in ranks
    ]
    heapify(heap)

    num_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_index[left]
        if ranks.get((symbols[left], symbols[right])) != rank:
            continue
        symbols[left] += symbols[right]
        symbols[right] = None
        next_index[left] = next_index[right]
        prev_index[next_index[left]] = left
        num_merges += 1
        for first, second in ((prev_index[left], left), (left, next_index[left])):
            if (rank := ranks.get((symbols[first], symbols[second]))) is not None:
                heappush(heap, (rank, first))
    return num_merges
