"""Customer id handling."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def sanitize_id(col: "Column | str") -> Column:
    """Replace every ``,`` in an id with ``/`` so ids survive comma-separated files.

    The length and every other character (case, blanks, Unicode) stay as they
    are.  ``replace`` returns an id without a comma as it is, while
    ``translate`` would rebuild each id character by character.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.replace(c, F.lit(","), F.lit("/"))
