"""Analyses that explain the report's figures.

Each query takes a session and the source folder. Given ``lake_dir`` it reads the stored datasets; without it,
it derives them from the sources.
"""
