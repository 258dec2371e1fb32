"""Expressions for materialized tree paths: '/' is the root and '/1/2.5/-1/' is a node at depth 3.

Valid paths are canonical, so they are joined and grouped as plain strings and parsed into numbers only
for sorting. Validate stored values with `valid_path_or_null` before using the other functions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_PATTERN = r"(?:0|-?[1-9][0-9]{0,14})"
_PATH_PATTERN = rf"^/(?:{_NUMBER_PATTERN}(?:\.{_NUMBER_PATTERN})*+/)*+\z"


def valid_path_or_null(col_name: str) -> Column:
    """Return the column value if it is a valid path, otherwise null."""
    return F.when(F.col(col_name).rlike(_PATH_PATTERN), F.col(col_name))


def depth(path: Column | str) -> Column:
    """Return the number of path segments, which is 0 for the root."""
    return F.length(path) - F.length(F.replace(path, F.lit("/"))) - 1


def is_top_level(path: Column | str) -> Column:
    """Check whether the path is a direct child of the root."""
    return depth(path) == 1


def _path_prefix(path: Column | str, num_segments: Column) -> Column:
    return F.concat(
        F.call_function("substring_index", path, F.lit("/"), num_segments + 1),
        F.lit("/"),
    )


def parent(path: Column | str) -> Column:
    """Return the parent path, or null for the root."""
    path_depth = depth(path)
    return F.when(path_depth > 0, _path_prefix(path, path_depth - 1))


def top_level_path(path: Column | str) -> Column:
    """Return the path truncated to its first segment, or null for the root."""
    return F.when(depth(path) > 0, _path_prefix(path, F.lit(1)))


def ancestor_paths(path: Column | str) -> Column:
    """Return all paths from the root to this one, inclusive. Exploding them turns a subtree test into an equi-join."""
    return F.transform(
        F.sequence(F.lit(0), depth(path)),
        lambda num_segments: _path_prefix(path, num_segments),
    )


def is_in_subtree(path: Column | str, ancestor: Column | str) -> Column:
    """Check whether the path is `ancestor` or one of its descendants."""
    return F.startswith(path, ancestor)


def steps(path: Column | str) -> Column:
    """Parse path segments into numeric arrays that sort in depth-first order: /1/, /1/2/, /1/10/, /1.1/, /2/."""
    segments = F.array_remove(F.split(path, "/"), "")
    return F.transform(segments, lambda seg: F.split(seg, r"\.").cast("array<bigint>"))


def from_steps(parsed_path: Column | str) -> Column:
    """Build a path string from numeric segments. Inverse of `steps`."""
    segments = F.transform(
        parsed_path,
        lambda seg: F.concat(F.array_join(seg.cast("array<string>"), "."), F.lit("/")),
    )
    return F.concat(F.lit("/"), F.array_join(segments, ""))
