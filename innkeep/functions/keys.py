"""Normalized keys for joining sales to members and to the room catalogue.

* A member key is an e-mail address with surrounding white space removed and
  lower-cased; null or empty keys mean "no member".
* A canonical room type is a room type text after Unicode compatibility
  normalization (NFKC), trimming and lower-casing, so that case, full-width
  forms and padding do not matter while inner characters still do.

Both are plain column expressions.  NFKC runs in the JVM through ICU (which
ships with Spark) and only for texts that contain non-ASCII characters, since
NFKC leaves ASCII unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space at either end of a text: Unicode White_Space plus the ASCII
# information separators U+001C..U+001F, which Python's str.strip also removes.
_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"
_NON_ASCII = r"[^\x00-\x7F]"


def strip_space(text: Column) -> Column:
    """Remove white space (Unicode rules) from both ends of a text."""
    return F.regexp_replace(text, _EDGE_SPACE, "")


def member_key(email: Column) -> Column:
    """Normalized member key of an address; null when null or empty."""
    key = F.lower(strip_space(email))
    return F.when(key != "", key)


def nfkc(text: Column) -> Column:
    """Unicode NFKC normalization of a text; ASCII texts pass unchanged."""
    normalized = F.call_function(
        "reflect", F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), text, F.lit(True))
    return F.when(text.rlike(_NON_ASCII), normalized).otherwise(text)


def room_type_text_key(room_type: Column) -> Column:
    """NFKC-normalized, trimmed, lower-cased room type text."""
    return F.lower(strip_space(nfkc(room_type)))
