"""Calendar parts cut from the written creation instant.

Creation instants arrive as text such as ``2014-01-01T02:10:00Z``. The year,
month and hour reported for a question are the fields *as written*: an offset
such as ``+05:30`` is accepted but never applied, and the session time zone
plays no part. Parsing to a zoned timestamp and extracting the hour would
shift it (``02:10Z`` is hour 21 of the previous day in New York), so the
fields are cut from the text and only validated as a real calendar instant.

Everything here is a JVM-side column expression, so it stays inside
whole-stage code generation. The layout is checked without a regular
expression: every digit is mapped to ``0`` and the result must be one of the
accepted masks. The fields then sit at fixed offsets and are cut with
``substring``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space ignored around the instant: Java's \s set.
_BLANKS = " \t\n\x0b\f\r"

# The accepted layout once surrounding white space is trimmed: a date,
# optionally followed by a time of day and then ``Z`` or a numeric offset.
CREATION_LAYOUT = r"^\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2}))?$"
# The same layouts with every digit written as 0.
_LAYOUT_MASKS = ("0000-00-00", "0000-00-00T00:00:00Z", "0000-00-00T00:00:00+00:00", "0000-00-00T00:00:00-00:00")


def creation_parts(text: Column | str) -> Column:
    """Return ``struct(valid, year, month, hour, day)`` for a creation-instant string.

    ``valid`` is false for NULL text, for other layouts (``NA``, empty,
    ``yesterday``, ``2015/06/01 10:00``) and for impossible instants (month 13,
    30 February, hour 25, second 60). Year, month and hour are NULL unless
    ``valid``; a bare date gives hour 0.
    """
    text = F.col(text) if isinstance(text, str) else text
    t = F.btrim(text, F.lit(_BLANKS))
    shaped = F.translate(t, "123456789", "000000000").isin(*_LAYOUT_MASKS)
    year = F.substring(t, 1, 4).cast("int")
    month = F.substring(t, 6, 2).cast("int")
    day = F.substring(t, 9, 2).cast("int")
    has_time = F.length(t) > 10
    hour = F.when(has_time, F.substring(t, 12, 2).cast("int")).otherwise(F.lit(0))
    minute = F.when(has_time, F.substring(t, 15, 2).cast("int")).otherwise(F.lit(0))
    second = F.when(has_time, F.substring(t, 18, 2).cast("int")).otherwise(F.lit(0))
    # Only evaluated on the accepted layout, so every cast above sees digits.
    # A real instant has a month 1-12, a day within that month of that year
    # (Gregorian leap years), an hour 0-23 and minutes and seconds 0-59; plain
    # integer tests, cheaper than building a timestamp for every row.
    leap = ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)
    month_days = (
        F.when(month == 2, F.when(leap, F.lit(29)).otherwise(F.lit(28)))
        .when(month.isin(4, 6, 9, 11), F.lit(30))
        .otherwise(F.lit(31))
    )
    real = (
        month.between(1, 12) & (day >= 1) & (day <= month_days)
        & (hour <= 23) & (minute <= 59) & (second <= 59)
    )
    valid = F.coalesce(F.when(shaped, real), F.lit(False))
    # The fields sit behind a single test of ``valid`` (NULL struct when the
    # text is unreadable), so reading several fields shares one evaluation.
    fields = F.when(valid, F.struct(year.alias("year"), month.alias("month"), hour.alias("hour"), day.alias("day")))
    return F.struct(
        fields.isNotNull().alias("valid"),
        fields.getField("year").alias("year"),
        fields.getField("month").alias("month"),
        fields.getField("hour").alias("hour"),
        fields.getField("day").alias("day"),
    )


def written_time(text: Column | str) -> Column:
    """The date and time of a creation instant as written (``timestamp_ntz``), without its offset.

    A bare date is midnight; NULL where :func:`creation_parts` finds no instant.
    """
    text = F.col(text) if isinstance(text, str) else text
    return F.when(creation_parts(text).getField("valid"), F.left(F.btrim(text, F.lit(_BLANKS)), F.lit(19)).try_cast("timestamp_ntz"))
