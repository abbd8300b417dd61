"""Zone-free timestamp parsing.

Local clock readings (forecast hours, extraction times in file names) carry no
zone. Casting text straight to ``timestamp_ntz`` reads them without ever
passing through the session's zone, so readings in a daylight-saving gap are
not shifted; text that does not parse gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A file-name stamp: yyyy-MM-dd_HH-mm-ss with an optional fraction.
NAME_STAMP = r"^(\d{4}-\d{2}-\d{2})_(\d{2})-(\d{2})-(\d{2})(\.\d{1,6})?$"


def parse_local_timestamp(text: Column) -> Column:
    """A ``timestamp_ntz`` from ``yyyy-MM-dd HH:mm:ss[.ffffff]`` text (or ``T`` between date and time)."""
    return text.try_cast("timestamp_ntz")


def parse_name_stamp(text: Column, fraction: bool = True) -> Column:
    """A ``timestamp_ntz`` from a file-name stamp ``yyyy-MM-dd_HH-mm-ss[.ffffff]``.

    Without ``fraction`` the seconds' fraction is ignored.
    """
    replacement = "$1 $2:$3:$4$5" if fraction else "$1 $2:$3:$4"
    canonical = F.regexp_replace(text, NAME_STAMP, replacement)
    return F.when(text.rlike(NAME_STAMP), canonical.try_cast("timestamp_ntz"))


def local_timestamp_literal(value) -> Column:
    """A ``timestamp_ntz`` literal of a naive ``datetime``, built from its text so no zone applies."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
