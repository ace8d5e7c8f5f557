"""String normalisation and length checks for ids, lots and stages."""

from pyspark.sql import Column
from pyspark.sql.functions import length, rtrim, upper


def normalised(text: Column | str) -> Column:
    """Normalise a key for comparison by trimming trailing spaces and converting to upper case.

    Accents, leading spaces and other whitespace remain significant.
    """
    return upper(rtrim(text))


def longer_than(text: Column | str, max_length: int) -> Column:
    """Check whether a string exceeds `max_length` code points, ignoring trailing spaces."""
    return length(rtrim(text)) > max_length
