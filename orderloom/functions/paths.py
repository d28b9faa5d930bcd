"""Column expressions that extract components of a file path."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def file_name(path: Column | str) -> Column:
    """Return the last ``/``-separated path component."""
    return F.substring_index(path, "/", -1)


def file_stem(path: Column | str) -> Column:
    """Return the file name up to its first dot."""
    return F.substring_index(file_name(path), ".", 1)


def file_extension(path: Column | str) -> Column:
    """Return the lowercased text after the file name's last dot; null if it has no dot."""
    name = file_name(path)
    return F.when(name.contains("."), F.lower(F.substring_index(name, ".", -1)))
