"""Summaries, chart tables and top keywords for the monthly report."""
