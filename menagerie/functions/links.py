"""Helpers for parsing links between documents."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract, rtrim, substring_index

MAX_LINK_ID = 10**18 - 1


def extract_link_id(url: Column) -> Column:
    """Extract the ID from a URL's last path segment; null unless it is 1 to 18 digits."""
    last_segment = substring_index(rtrim(url, lit("/")), "/", -1)
    return regexp_extract(last_segment, r"^[0-9]{1,18}\z", 0).try_cast("bigint")
