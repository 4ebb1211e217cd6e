"""Sources: the Parquet input tables, text files with line positions, dictionaries, pages."""

from tagtrail.sources.dictionaries import (
    dedupe_dictionary,
    dictionary_conflicts,
    dictionary_quarantine,
    drop_header_lines,
    load_city_dictionary,
    load_tag_dictionary,
    parse_dictionary_lines,
)
from tagtrail.sources.event_pages import event_page_validation, load_event_pages, page_elements
from tagtrail.sources.tables import Inputs, read_table
from tagtrail.sources.text_lines import scan_text_lines

__all__ = [
    "Inputs",
    "dedupe_dictionary",
    "dictionary_conflicts",
    "dictionary_quarantine",
    "drop_header_lines",
    "event_page_validation",
    "load_city_dictionary",
    "load_event_pages",
    "load_tag_dictionary",
    "page_elements",
    "parse_dictionary_lines",
    "read_table",
    "scan_text_lines",
]
