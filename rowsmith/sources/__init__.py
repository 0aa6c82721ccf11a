"""Scans, sources and sinks."""

from rowsmith.sources.files import data_lines, delimited_lines, delimited_scan, header_skip_scan, literal_table, text_scan
from rowsmith.sources.sinks import header_sink, json_sink, multi_sink, single_file_sink, text_sink
from rowsmith.sources.tables import read_table

__all__ = [
    "data_lines",
    "delimited_lines",
    "delimited_scan",
    "header_sink",
    "header_skip_scan",
    "json_sink",
    "literal_table",
    "multi_sink",
    "read_table",
    "single_file_sink",
    "text_scan",
    "text_sink",
]
