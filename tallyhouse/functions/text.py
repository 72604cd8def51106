"""Text helpers used on size lists."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space (spaces, tabs, line breaks, no-break space ...).
OUTER_WHITESPACE = r"(?U)^\s+|\s+$"


def split_literal(c: Column | str, delimiter: str = "|") -> Column:
    """Split text at every occurrence of a literal delimiter, keeping empty tokens.

    'S||S' gives ['S', '', 'S'], '' gives [''] and NULL gives NULL.  The
    delimiter is quoted, so '|' is never read as a regular expression.
    """
    text = F.col(c) if isinstance(c, str) else c
    return F.split(text, re.escape(delimiter), -1)


def trim_unicode(c: Column | str) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    text = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(text, OUTER_WHITESPACE, "")
