"""Byte-level BPE vocabularies."""

import json
import os
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession

DEFAULT_FILE = "byte_bpe_50k.json"


def broadcast_vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a ``tokenizers`` file's text, by default the 50k vocabulary in ``$TOKENIZER_DIR``.

    Raises ValueError unless it is a plain byte-level BPE, which encodes each word independently.
    """
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    definition = file.read_text(encoding="utf-8")
    if not _is_plain_byte_bpe(json.loads(definition)):
        raise ValueError(
            f"{file} is not a byte-level BPE without normaliser or word markers"
        )
    return spark.sparkContext.broadcast(definition)


def _is_plain_byte_bpe(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config["normalizer"]
        and not any(model.get(option) for option in model_options)
        and not any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    )
