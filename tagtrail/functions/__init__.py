"""Column-level functions: whitespace splitting, strict parsing, day bucketing, text terms."""

from tagtrail.functions.dates import (
    DEFAULT_EVENT_DAY,
    event_day,
    file_day,
    log_day,
    log_hour,
    parse_event_start,
    utc_date,
)
from tagtrail.functions.events import (
    DEFAULT_EVENT_CITY,
    event_city,
    search_terms,
    tokenize_descriptions,
)
from tagtrail.functions.keywords import keyword_list, keyword_set
from tagtrail.functions.text import bigint_or_null, field, split_fields, strip_trailing_whitespace

__all__ = [
    "DEFAULT_EVENT_CITY",
    "DEFAULT_EVENT_DAY",
    "bigint_or_null",
    "event_city",
    "event_day",
    "field",
    "file_day",
    "keyword_list",
    "keyword_set",
    "log_day",
    "log_hour",
    "parse_event_start",
    "search_terms",
    "split_fields",
    "strip_trailing_whitespace",
    "tokenize_descriptions",
    "utc_date",
]
