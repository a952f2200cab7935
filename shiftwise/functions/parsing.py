"""Lenient parsing of landed text values.

A value that does not convert becomes NULL; none of these ever fails a job,
whatever ANSI mode says.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that reads as true or as false, compared after trimming, any case.
TRUE_WORDS = ("true", "t", "yes", "y", "1")
FALSE_WORDS = ("false", "f", "no", "n", "0")

_DATE_TIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
_DATE = r"^\d{4}-\d{2}-\d{2}$"
_WHOLE = r"^[+-]?\d+$"


def parse_wall_clock(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` or a bare ``yyyy-MM-dd`` (midnight) as timestamp_ntz.

    The text is cast straight to a zone-free timestamp, so no session time
    zone is involved and wall-clock times inside a daylight-saving gap stay
    as written. Impossible dates give NULL.
    """
    return F.when(text.rlike(_DATE_TIME) | text.rlike(_DATE), text.try_cast("timestamp_ntz"))


def parse_date(text: Column) -> Column:
    """``yyyy-MM-dd`` as a date, anything else NULL."""
    return F.when(text.rlike(_DATE), F.try_to_date(text, "yyyy-MM-dd"))


def parse_whole_number(text: Column, type_name: str = "int") -> Column:
    """Text of a whole number as ``type_name``; fractions, words and overflow give NULL."""
    return F.when(text.rlike(_WHOLE), text.try_cast(type_name))


def parse_flag(text: Column) -> Column:
    """Yes/no text as a boolean; unknown words give NULL."""
    word = F.lower(F.trim(text))
    return F.when(word.isin(*TRUE_WORDS), F.lit(True)).when(word.isin(*FALSE_WORDS), F.lit(False))
