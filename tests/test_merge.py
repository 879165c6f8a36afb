"""Exhaustive tests of the merge operators on small combinations of stored and incoming rows."""

from itertools import product

from stockmart.operators import merge
from tests.merge_model import merge_rows
from tests.support import assert_same_rows, make_dataframe, records

SCHEMA = "key string, hash string, created bigint, file bigint"
SPEC = merge.MergeSpec(keys=["key"], kept=["created"], watched="hash")


def generate_hash_histories(max_length: int) -> list[str]:
    return [
        "".join(hashes)
        for n in range(max_length + 1)
        for hashes in product("ab", repeat=n)
    ]


def make_history_rows(key: str, hashes: str, first_file_id: int) -> list[dict]:
    return [
        {"key": key, "hash": hash_value, "created": file_id, "file": file_id}
        for file_id, hash_value in enumerate(hashes, first_file_id)
    ]


CASES = {
    f"{old}>{new}": (
        make_history_rows(f"{old}>{new}", old, -5),
        make_history_rows(f"{old}>{new}", new, 1),
    )
    for old, new in product(generate_hash_histories(2), generate_hash_histories(4))
}
REJECTED_KEYS = {key for key, case in CASES.items() if merge_rows(*case, SPEC) is None}


def get_stored_and_incoming_rows(keys) -> tuple[list[dict], list[dict]]:
    return tuple([row for key in keys for row in CASES[key][side]] for side in (0, 1))


def test_flags_exactly_the_ambiguous_updates_as_conflicts(spark):
    stored_df, incoming_df = (
        make_dataframe(spark, SCHEMA, rows)
        for rows in get_stored_and_incoming_rows(CASES)
    )
    for classified_df in (
        merge.match_stored(stored_df, incoming_df, SPEC),
        merge.classify_changes(stored_df, incoming_df, [], SPEC),
    ):
        assert {
            row["key"] for row in records(classified_df) if row["action"] == "conflict"
        } == REJECTED_KEYS


def test_merge_without_conflicts_matches_reference_model(spark):
    stored_rows, incoming_rows = get_stored_and_incoming_rows(
        CASES.keys() - REJECTED_KEYS
    )
    stored_df = make_dataframe(spark, SCHEMA, stored_rows)
    incoming_df = make_dataframe(spark, SCHEMA, incoming_rows)
    merged_df = merge.scd1_merge(
        stored_df, incoming_df, merge.match_stored(stored_df, incoming_df, SPEC), SPEC
    )
    assert_same_rows(records(merged_df), merge_rows(stored_rows, incoming_rows, SPEC))


def test_single_merge_of_collapsed_versions_matches_per_file_merges(spark):
    expected, versions = get_stored_and_incoming_rows(CASES)
    stored_df = make_dataframe(spark, SCHEMA, expected)
    for file_id in range(1, 5):
        expected = merge_rows(
            expected, [row for row in versions if row["file"] == file_id], SPEC
        )

    incoming_df = merge.collapse_versions(
        make_dataframe(spark, SCHEMA, versions), ["file"], SPEC
    )
    merged_df = merge.scd1_merge(
        stored_df, incoming_df, merge.match_stored(stored_df, incoming_df, SPEC), SPEC
    )
    assert_same_rows(records(merged_df), expected)
