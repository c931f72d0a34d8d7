"""Archive file names and object keys."""

from __future__ import annotations

import sys
import pandas as pd
from pyspark.sql import Column
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from inkflow.functions.clock import epoch_to_wall_clock, key_text
from inkflow.session import PACIFIC

# Python code here runs on executors; ship it by value so executors need not
# have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Characters replaced by "_" before normalisation: < > : " / \ | ? * . and space.
REPLACED_CHARACTERS = '<>:"/\\|?*. '
# Characters a safe name may keep after truncation.
KEPT_PATTERN = r"[^-_.() A-Za-z0-9]"
# Longest safe name.
MAX_NAME_LENGTH = 61


@pandas_udf(StringType())
def _nfkd_ascii(names: pd.Series) -> pd.Series:
    """Unicode NFKD, then drop every character outside ASCII (Spark has no NFKD)."""
    return names.str.normalize("NFKD").str.encode("ascii", "ignore").str.decode("ascii")


def sanitize_filename(c: Column | str) -> Column:
    """ASCII-safe file name of at most 61 characters.

    In order: replace the reserved characters with ``_``; normalise to NFKD and
    drop non-ASCII; keep the first 61 characters; drop anything outside
    ``[-_.() A-Za-z0-9]``.  Dropped punctuation still uses up length.
    """
    name = F.col(c) if isinstance(c, str) else c
    replaced = F.translate(name, REPLACED_CHARACTERS, "_" * len(REPLACED_CHARACTERS))
    ascii_only = _nfkd_ascii(replaced)
    return F.regexp_replace(F.substring(ascii_only, 1, MAX_NAME_LENGTH), KEPT_PATTERN, "")


def object_key(owner: Column | str, updated_epoch: Column | str, name: Column | str,
               tz: str = PACIFIC) -> Column:
    """``contracts/<owner>/<updated as MM-dd-yyyy'T'HH-mm-ss>/<safe name>.pdf``.

    Null when any part is null (``concat`` keeps nulls, unlike ``concat_ws``).
    The owner is used exactly as given.
    """
    owner_c = F.col(owner) if isinstance(owner, str) else owner
    updated_c = F.col(updated_epoch) if isinstance(updated_epoch, str) else updated_epoch
    return F.concat(
        F.lit("contracts/"), owner_c, F.lit("/"),
        key_text(epoch_to_wall_clock(updated_c, tz)), F.lit("/"),
        sanitize_filename(name), F.lit(".pdf"),
    )
