"""Helpers for grouping, sorting and aggregating tables represented as lists of dicts."""

from collections import defaultdict


def group_rows_by(rows, *keys):
    """Group rows by the given columns, using a scalar key for one column and a tuple for several."""
    groups = defaultdict(list)
    for row in rows:
        groups[
            row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys)
        ].append(row)
    return dict(groups)


def index_rows_by(rows, *keys):
    """Index rows by the given columns, keeping the last row for each key."""
    return {key: group[-1] for key, group in group_rows_by(rows, *keys).items()}


def sort_rows_by(rows, *keys):
    return sorted(rows, key=lambda row: [row[key] for key in keys])


def total(rows, column):
    return float(sum(row[column] for row in rows))


def count(rows, **conditions):
    return sum(
        all(row[column] == value for column, value in conditions.items())
        for row in rows
    )


def documents(rows):
    return len({row["doc_id"] for row in rows})


def connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components
