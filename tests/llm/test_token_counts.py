import random

import pytest

from stockmart.llm import queries
from stockmart.llm.token_counts import count_merges, count_tokens
from tests.llm.samples import to_multiset, documents, make_edge_case_documents


def test_bpe_merges_lowest_rank_first_and_leftmost_on_ties():
    assert count_merges("abc", {("b", "c"): 0, ("a", "b"): 1, ("ab", "c"): 2}) == 1
    assert count_merges("abc", {("a", "b"): 0, ("b", "c"): 1, ("ab", "c"): 2}) == 2
    assert count_merges("aaa", {("a", "a"): 0, ("a", "aa"): 1}) == 1
    assert count_merges("aaa", {("a", "a"): 0, ("aa", "a"): 1}) == 2
    assert count_merges("", {}) == 0


def test_counts_match_reference_tokenizer_on_edge_cases_and_random_text(spark, encode):
    rng = random.Random(1)
    parts = [
        *" \n\t\r\x0b\x1c\x85\xa0\u2003\u180e\u3000'.,1é字🙂\x00",
        "  ",
        "'s",
        "'ll",
    ]
    parts += ["the", "A", "<|endoftext|>", "<|endoftext"]
    rows = [(n, "".join(rng.choices(parts, k=n % 30))) for n in range(3000)]
    rows += [(5000, "a" * 50_000), (5001, " " * 5000), *make_edge_case_documents()]
    expected = [
        (doc_id, len((text or "").encode()), len(encode(text))) for doc_id, text in rows
    ]
    assert to_multiset(count_tokens(documents(spark, rows))) == to_multiset(expected)


def test_report_flags_documents_over_token_limit(spark, encode, corpus_dir):
    texts = dict(
        queries.read_table(spark, corpus_dir, "documents")["doc_id", "text"].collect()
    )
    counts = {doc_id: len(encode(text)) for doc_id, text in texts.items()}
    expected = [
        (doc_id, len(texts[doc_id].encode()), count, count > 512)
        for doc_id, count in counts.items()
    ]
    assert to_multiset(queries.token_counts(spark, corpus_dir)) == to_multiset(expected)


def test_empty_input_returns_no_rows(spark):
    assert count_tokens(documents(spark, [])).collect() == []


def test_rejects_non_byte_level_vocabulary(spark, tokenizer_dir):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(documents(spark, []), str(tokenizer_dir / "word_bpe_49k.json"))
