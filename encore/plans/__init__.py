"""Whole jobs and one function per query over a data folder."""
