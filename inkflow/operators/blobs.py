"""Classify downloaded document bytes before they are archived."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TAIL = 1024


def _ends_with_eof(content: Column) -> Column:
    # Look at the last kilobyte; fall back to the whole body only when trailing
    # white space leaves too little of it to hold the marker.
    tail = F.decode(F.substring(content, -_TAIL, _TAIL), "ISO-8859-1")
    tail_trimmed = F.regexp_replace(tail, "[ \r\n]+$", "")
    whole_trimmed = F.regexp_replace(F.decode(content, "ISO-8859-1"), "[ \r\n]+$", "")
    return F.when(F.length(tail_trimmed) < 5, whole_trimmed.endswith("%%EOF")).otherwise(
        tail_trimmed.endswith("%%EOF"))


def blob_status(http_status: Column, content: Column) -> Column:
    """http, empty, not pdf, truncated or ok: the first rule that applies."""
    size = F.coalesce(F.octet_length(content), F.lit(0))
    head = F.substring(content, 1, 5)
    return (F.when(http_status.isNotNull() & (http_status != 200), F.lit("http"))
            .when(size == 0, F.lit("empty"))
            .when(head != F.lit(b"%PDF-"), F.lit("not pdf"))
            .when(~_ends_with_eof(content), F.lit("truncated"))
            .otherwise(F.lit("ok")))
