"""Row-by-row pure-Python reference implementation used to verify the Spark merge."""

from stockmart.operators.merge import MergeSpec


def merge_rows(
    target_rows: list[dict], source_rows: list[dict], spec: MergeSpec
) -> list[dict] | None:
    """Upsert and return the target rows in order, then the inserts; None if an update is ambiguous."""
    source_by_key: dict[tuple, list[dict]] = {}
    for row in source_rows:
        source_by_key.setdefault(_get_merge_key(row, spec), []).append(row)

    merged = []
    for row in target_rows:
        matches = source_by_key.get(_get_merge_key(row, spec), [])
        if all(match[spec.watched] == row[spec.watched] for match in matches):
            merged.append(row)
        elif len(matches) > 1:
            return None
        else:
            merged.append({**matches[0], **{name: row[name] for name in spec.kept}})

    target_keys = {_get_merge_key(row, spec) for row in target_rows}
    return merged + [
        row for row in source_rows if _get_merge_key(row, spec) not in target_keys
    ]


def _get_merge_key(row: dict, spec: MergeSpec) -> tuple:
    return tuple(row[name] for name in spec.keys)
