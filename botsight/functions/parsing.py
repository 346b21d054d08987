"""Column expressions that take a raw log line apart.

A line looks like ``2016-03-01 10:10:00 PLAYER|[5300101][z7]item9,p1,3``:
a leading timestamp, then a marker ``PLAYER|[`` or ``LOGIN|[`` with a
seven-digit op code and ``]``, then the argument list.  All expressions are
built-in Spark functions, so they run inside whole-stage code generation.
Parsing reads every byte of the log, so each line gets one regex scan (for
the marker); the timestamp is checked on the fixed-width prefix and the
trimming uses character-set trims rather than regex replaces.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading timestamp, to the second: the first 19 characters must have this shape.
TIMESTAMP_WIDTH = 19
TIMESTAMP_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
# First marker whose op code has exactly seven digits followed by ']', and all after its '['.
MARKED_TEXT = r"(?s)(?:PLAYER|LOGIN)\|\[([0-9]{7}\].*)"
CODE_WIDTH = 7
# Characters U+0000..U+0020 are trimmed from both ends of the actor field.
EDGE_CONTROL_CODES = range(0x00, 0x21)


def timestamp_text(line: Column) -> Column:
    """The leading ``yyyy-MM-dd HH:mm:ss`` text, or null when the line lacks it."""
    head = F.substring(line, 1, TIMESTAMP_WIDTH)
    return F.when(head.rlike(TIMESTAMP_SHAPE), head)


def parse_timestamp(text: Column) -> Column:
    """Wall-clock timestamp without time zone; null for impossible dates or times."""
    return text.try_cast("timestamp_ntz")


def marked_text(line: Column) -> Column:
    """The line from the first complete marker's op code on, or null.

    The text itself is taken rather than its position, since positions found
    by a regex count characters above U+FFFF twice.
    """
    return F.nullif(F.regexp_extract(line, MARKED_TEXT, 1), F.lit(""))


def op_code(marked: Column) -> Column:
    """The seven digits that ``marked_text`` starts with."""
    return F.substring(marked, 1, CODE_WIDTH)


def argument_text(marked: Column) -> Column:
    """Argument text: after the marker, trailing ``]`` removed, then after the last ``]``."""
    after_marker = F.substr(marked, F.lit(CODE_WIDTH + 2))
    return F.substring_index(F.rtrim(after_marker, F.lit("]")), "]", -1)


def argument_field(args: Column, position: Column) -> Column:
    """The comma-separated field at a 0-based position; null when it is missing."""
    return F.get(F.split(args, ",", -1), position)


def trim_edge_controls(text: Column) -> Column:
    """Remove U+0000..U+0020 from both ends; a no-break space is kept."""
    controls = F.concat(*[F.char(F.lit(code)) for code in EDGE_CONTROL_CODES])
    return F.btrim(text, controls)
