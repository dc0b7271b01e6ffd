"""Readers and writers for line-oriented text and the tables built from it."""

from textloom.sources.documents import (
    document_quarantine,
    documents_from_lines,
    parse_document_lines,
    read_documents,
)
from textloom.sources.edges import (
    edge_quarantine,
    edges_from_lines,
    edges_from_links,
    parse_edge_lines,
    read_edges,
)
from textloom.sources.frequency_files import (
    read_relative_frequency,
    read_relative_frequency_lines,
    write_relative_frequency,
)
from textloom.sources.index_files import (
    read_index,
    read_index_lines,
    write_index,
)
from textloom.sources.lines import distinct_lines, read_lines, read_numbered_lines

__all__ = [
    "distinct_lines",
    "document_quarantine",
    "documents_from_lines",
    "edge_quarantine",
    "edges_from_lines",
    "edges_from_links",
    "parse_document_lines",
    "parse_edge_lines",
    "read_documents",
    "read_edges",
    "read_index",
    "read_index_lines",
    "read_lines",
    "read_numbered_lines",
    "read_relative_frequency",
    "read_relative_frequency_lines",
    "write_index",
    "write_relative_frequency",
]
