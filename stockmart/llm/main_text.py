"""Extracts the main text of web pages with a recurrent block labeller.

Each text block is encoded as a feature vector of its tag path and hashed words. A bidirectional
LSTM labels each block using the rest of the page as context (based on Leonhardt et al., 2020).
"""

import random
import zlib
from collections.abc import Sequence
from itertools import compress, islice

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockmart.llm.bilstm import BiLSTM, train
from stockmart.llm.html_blocks import Block, extract_text_blocks
from stockmart.llm.html_layouts import Example, random_layout, self_labelled
from stockmart.llm.html_marks import BOILERPLATE_BITS, PATH_BITS
from stockmart.llm.tasks import chunked, map_partitions, sql_type, utf8

SAMPLE_PAGES = 300
SAMPLE_PAGE_BYTES = 256 << 10
WORD_BUCKETS = 32
_SYNTHETIC_LAYOUTS = 2500
_TRAINING_STEPS = 400
_BLOCKS_PER_BATCH = 8192


def fit_labeller(
    pages: DataFrame,
    sample_size: int = SAMPLE_PAGES,
    html_column: str = "html",
    seed: int = 0,
) -> BiLSTM:
    """Train a labeller on synthetic layouts and sampled pages weakly labelled by their markup.

    Samples by hash up to ``sample_size`` distinct pages of at most ``SAMPLE_PAGE_BYTES`` each.
    If the sample is empty, only the synthetic layouts are used.
    """
    parsed = [
        extract_text_blocks(page)
        for page in sample_html(pages, sample_size, html_column)
    ]
    texts = [block.text for blocks in parsed for block in blocks]
    rng = random.Random(seed)
    layouts = [random_layout(texts, rng) for _ in range(_SYNTHETIC_LAYOUTS)]
    return train_labeller([*map(self_labelled, parsed), *layouts], seed)


def sample_html(pages: DataFrame, size: int, html_column: str = "html") -> list[str]:
    """Return the ``size`` distinct pages with the lowest hashes, skipping empty or oversized ones.

    Hashes are selected first so that only the sampled pages are collected to the driver,
    regardless of the number of tasks.
    """
    hashed = (
        pages.select(utf8(html_column).alias("data"))
        .filter(F.length("data").between(1, SAMPLE_PAGE_BYTES))
        .select(F.xxhash64("data").alias("hash"), "data")
    )
    hash_rows = hashed.select("hash").distinct().orderBy("hash").limit(size).collect()
    sample = (
        hashed.filter(F.col("hash").isin([row.hash for row in hash_rows]))
        .distinct()
        .collect()
    )
    return [row.data.decode(errors="replace") for row in sorted(sample)]


def train_labeller(examples: Sequence[Example], seed: int = 0) -> BiLSTM:
    """Train a labeller on pages given as sequences of (block, is main text) pairs."""
    sequences = []
    for example in filter(None, examples):
        blocks, labels = zip(*example)
        sequences.append((block_features(blocks), np.array(labels, float)))
    return train(sequences, _TRAINING_STEPS, seed=seed)


def extract_main_text(
    pages: DataFrame,
    labeller: BiLSTM,
    columns: Sequence[str] = ("page_id", "url"),
    html_column: str = "html",
) -> DataFrame:
    """Return the given ``columns`` of each page plus its main ``text``, one block per line.

    Each page is processed in full in a single pass. Null or empty HTML, or a page with no main
    blocks, yields an empty string. Nulls in ``columns`` and duplicate rows are preserved, other
    columns are ignored, and empty input returns no rows.
    """

    def extract_partition(rows):
        parsed = (
            (row[:-1], extract_text_blocks(row[-1].decode(errors="replace")))
            for row in rows
        )
        for batch in chunked(
            parsed, lambda page: _batch_weight(page[1]), _BLOCKS_PER_BATCH
        ):
            passthrough, blocks = zip(*batch)
            for values, text in zip(passthrough, predict_main_texts(blocks, labeller)):
                yield *values, text

    schema = ", ".join(
        [*(f"`{name}` {sql_type(pages, name)}" for name in columns), "text string"]
    )
    return map_partitions(
        pages.select(*columns, utf8(html_column)), extract_partition, schema
    )


def _batch_weight(blocks: Sequence[Block]) -> int:
    return 1 + sum(1 + len(block.text) // 1024 for block in blocks)


def predict_main_texts(pages: Sequence[Sequence[Block]], labeller: BiLSTM) -> list[str]:
    features = block_features([block for blocks in pages for block in blocks])
    is_main = iter(
        (labeller.logits(features, [len(blocks) for blocks in pages]) > 0).tolist()
    )
    return [
        "\n".join(
            block.text for block in compress(blocks, list(islice(is_main, len(blocks))))
        )
        for blocks in pages
    ]


def block_features(blocks: Sequence[Block]) -> np.ndarray:
    """Build one feature row per block: tag path bits, hashed word frequencies and a few scalars."""
    paths = b"".join(block.element.path.to_bytes(PATH_BITS // 8) for block in blocks)
    path_bits = np.unpackbits(np.frombuffer(paths, np.uint8)).reshape(-1, PATH_BITS)

    hashes, lengths = [], []
    for block in blocks:
        words = block.text.encode().lower().split()
        hashes += map(zlib.crc32, words)
        lengths.append(len(words))
    lengths = np.array(lengths, int)
    indices = np.repeat(np.arange(len(blocks)) * WORD_BUCKETS, lengths)
    indices += np.array(hashes, int) % WORD_BUCKETS
    counts = np.bincount(indices, minlength=len(blocks) * WORD_BUCKETS).reshape(
        -1, WORD_BUCKETS
    )

    scalar_features = [
        np.ones(len(blocks)),
        np.log1p(lengths) / 4,
        np.tanh([block.element.depth / 16 for block in blocks]),
        [block.link_share for block in blocks],
        [bool(block.element.path & BOILERPLATE_BITS) for block in blocks],
    ]
    return np.hstack(
        [path_bits, counts / lengths[:, None], np.transpose(scalar_features)]
    )
