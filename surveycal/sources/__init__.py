"""Readers of the three inputs and the dated CSV writer."""

from surveycal.sources.readers import (
    read_table,
    scan_census,
    scan_respondents,
    scan_sampling_frame,
)

__all__ = [
    "read_table",
    "scan_census",
    "scan_respondents",
    "scan_sampling_frame",
]
